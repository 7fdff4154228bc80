"""Small web pages with marked main text, from which the extractor takes its weights.

They are made up for this purpose and show common page layouts. The attribute ``main`` marks elements
with main text, ``rest`` elements inside them that do not belong to it.
"""

PAGES = (
    """<body><header class="site-header masthead"><a>Daily paper</a><p class="tagline">News for all</p></header>
    <nav class="menu navbar navigation"><ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    <article main><h1>Bridge opens after two years</h1><p>The new bridge was opened on Monday by the mayor.</p>
    <p>Work had begun two years ago and cost less than planned, as the town council said.</p>
    <aside rest class="related recommended"><ul><li><a>More bridges</a></li><li><a>Older news</a></li></ul></aside>
    <p>Cyclists get a lane of their own.</p></article>
    <div class="sidebar"><ul><li><a>Most read</a></li><li><a>Weather</a></li></ul></div>
    <footer class="site-footer"><p class="copyright">All rights reserved</p><a>Contact</a><a>Imprint</a></footer></body>""",
    """<body><div class="cookie consent notice"><p>We use cookies on this site.</p><button>Accept</button></div>
    <div id="menu" class="topbar"><a>Start</a><a>Recipes</a><a>Shop</a></div>
    <div class="content post entry" main><h2>Bread without kneading</h2><p>Mix flour, water, salt and a little yeast.</p>
    <ol><li>Let the dough rest overnight in a cool place.</li><li>Bake it in a hot pot for forty minutes.</li></ol>
    <div rest class="ad advert advertisement sponsored"><a>Buy our pots</a><p>Only today at half the price</p></div>
    <p>It keeps for a week.</p></div>
    <div id="comments" class="comment discussion"><h3>Comments</h3><div class="comment reply"><p>Great bread, thank you!</p>
    <p>Mine was too wet, what did I do wrong?</p></div></div>
    <div class="newsletter subscribe signup"><p>Get our letter every week</p></div></body>""",
    """<body><ul class="breadcrumb breadcrumbs"><li><a>Guide</a></li><li><a>Lakes</a></li></ul>
    <main main><section><h1>The northern lakes</h1><p>Three lakes lie close together in the north of the valley.</p>
    <blockquote>Nowhere is the water clearer, wrote a traveller long ago.</blockquote>
    <table><tr><td>Depth</td><td>forty metres</td></tr></table></section>
    <div rest class="share social"><a>Share</a><a>Post</a></div>
    <form rest class="search login"><label>Find a lake</label><input><button>Go</button></form></main>
    <div class="banner promo promotion"><a>Rooms from a small price</a></div>
    <div class="pagination pager"><a>Back</a><a>Next</a></div><div class="widget"><a>Tags</a></div></body>""",
    """<body><div role="banner"><a>Town library</a></div><div role="navigation"><a>Books</a><a>Hours</a></div>
    <div class="alert warning popup modal"><p>The library is closed on Friday.</p></div>
    <div class="article text story body" main><h1>A reading for children</h1><p>On Sunday an author reads from a new book.</p>
    <p>Entry is free and there is cake for everybody who comes early.</p><pre>Sunday, three o'clock</pre></div>
    <div role="complementary"><a>New books</a></div><div role="search"><a>Search</a></div>
    <div role="contentinfo"><a>Legal notice</a><a>Privacy</a></div></body>""",
    """<body><div><a>Home</a><a>Blog</a><a>About</a></div><div main><p>I walked along the coast for nine days last spring.</p>
    <p>The path is easy to find, but take enough water with you.</p><p>At night it gets cold.</p></div>
    <div class="footer"><a>About me</a><a>Contact</a></div><div class="toolbar disclaimer"><p>Views are my own</p></div></body>""",
)
