import random
import time
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import functions as F

from alarmlake.llm import html_text, language, quality, rules, toxicity
from tests.llm.rows import ODD_TEXTS, odd_documents


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_grades_are_ordered_on_unseen_texts(spark):
    rng = random.Random(1)

    def text(grade):  # made up: the lower the grade, the more shouted words and signs
        return " ".join(w.upper() + "!!" if rng.random() > (grade + 0.5) / 3.5 else w for w in words(rng, "abcdefgh", 60).split())

    grades = [i % 4 for i in range(400)]
    model = quality.fit_grades([text(g) for g in grades], grades)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    expected = model.tails([text(g) for g in grades]).sum(axis=1)
    assert np.mean(np.abs(expected - grades) < 0.75) > 0.9
    graded = quality.grade_texts(odd_documents(spark), "text", model)
    assert graded.columns == ["doc_id", "text", "score", "token_ids", "kept", "a.b", "expected_grade", "tail_probability"]
    assert all(0 <= r.tail_probability <= 1 for r in graded.collect()) and graded.count() == len(ODD_TEXTS)
    assert quality.fit_grades([], []).tails(["x"]).shape == (1, 1)


def test_toxic_texts_are_recognised_by_words_and_word_parts(spark):
    rng = random.Random(2)

    def text(toxic):  # made up: "zork" and words that begin with "vuxq" stand for insults
        found = words(rng, "abcdefgh", rng.randint(20, 150)).split()
        if toxic:
            found[rng.randrange(len(found))] = rng.choice(["zork", "vuxq" + words(rng, "abcdefgh", 1)])
        return " ".join(found)

    labels = [i % 2 for i in range(1000)]
    model = toxicity.train([text(y) for y in labels], labels)
    assert np.mean((model.score([text(y) for y in labels]) >= 0.5) == labels) > 0.95
    long = words(rng, "abcdefgh", 5000)
    assert model.score([long + " zork"])[0] > model.score([long])[0]
    scored = toxicity.score_toxicity(odd_documents(spark), "text", model)
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(ODD_TEXTS)
    assert (model.score([None, "", "?!"]) == 0).all()
    assert (toxicity.train([], []).score(["a", None]) < 1e-9).all()


def test_gradients_match_small_changes():
    rng = np.random.default_rng(3)
    model = toxicity.train(["a b c", "d e f"] * 10, [0, 1] * 10, passes=1)
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    vectors, windows = rng.normal(size=(41, 2 * toxicity.VECTOR)), rng.integers(0, 41, (5, toxicity.WINDOW))
    slope = rng.normal(size=5)

    def total():
        return (toxicity._forward(w, toxicity._project(w, vectors), windows)[0] * slope).sum()

    _, kept = toxicity._forward(w, toxicity._project(w, vectors), windows, keep=True)
    found, _ = toxicity._gradients(w, vectors, windows, slope, kept)
    for name in ("update_in_f", "reset_on_b", "new_on_f", "new_base_b", "attend", "out"):
        place = tuple(rng.integers(0, n) for n in w[name].shape)
        w[name][place] += 1e-2
        more = total()
        w[name][place] -= 2e-2
        less = total()
        w[name][place] += 1e-2
        assert abs((more - less) / 2e-2 - found[name][place]) < 2e-2 * (1 + abs(found[name][place])), name


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdeé", "bb": "abcdxy", "cc": "日本語学"}
    sample = [(words(rng, letters[lang], rng.randint(3, 40)), lang) for lang in letters for _ in range(100)]
    frame = spark.createDataFrame(sample, "text string, lang string")
    frequency = language.inverse_frequencies(frame, "text")
    counted = sum((language.gram_counts(t) > 0).astype(int) for t, _ in sample)
    assert np.allclose(frequency, np.log((1 + len(sample)) / (1 + counted)) + 1)
    model = language.train(sample, frequency)
    assert (model.weights == 0).mean() > 0.5  # the penalty leaves most weights at zero
    found = [model.predict(words(rng, letters[lang], 20))[0] == lang for lang in letters for _ in range(50)]
    assert np.mean(found) > 0.95
    rows = {r.doc_id: r for r in language.identify(odd_documents(spark), "text", model).collect()}
    assert [(rows[i].lang_pred, rows[i].score) for i in (None, 1, 2, 3)] == [("und", 0.0)] * 4
    assert rows[8].lang_pred == "cc"
    assert language.train([], frequency).predict("a") == ("und", 0.0)


def test_counts_match_their_definitions():
    rng = random.Random(5)
    compressor = zstandard.ZstdCompressor(level=1)
    for i in range(300):
        text = "".join(rng.choice(["a", "b", "é", "#", "|", " ", " ", "\n", " ", "\t"]) for _ in range(rng.randint(0, 90)))
        found = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        windows = [tuple(found[k : k + 5]) for k in range(len(found) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        got = rules.judge(text, compressor)
        assert got[:5] == (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert got[8] == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))


def test_compression_bands_reject_noise_and_repetition(spark):
    rng = random.Random(6)
    vocabulary = words(rng, "etaoinshr", 3000).split()
    prose = " ".join(rng.choice(vocabulary) for _ in range(4000))
    noise = " ".join("".join(chr(rng.randrange(33, 0x2000)) for _ in range(12)) for _ in range(1200))
    verdicts = spark.createDataFrame([(0, prose), (1, noise), (2, prose[:12_000] + noise[:9000] + prose[12_000:]), (3, "so it goes. " * 900)], "id int, text string")
    assert {r.id: r.kept for r in rules.apply_rules(verdicts, "text").collect()} == {0: True, 1: False, 2: False, 3: False}
    rows = {r.doc_id: r for r in rules.apply_rules(odd_documents(spark), "text").collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[None].n_words == 0 and rows[None].base_failed and not rows[None].kept


def test_limits_learned_from_sound_texts(spark):
    """Sound texts with one that has very many copies; then lists that compress better than any of them."""
    rng = random.Random(8)
    vocabulary = words(rng, "etaoinshrdlucm", 4000).split()
    sound = [" ".join(rng.choice(vocabulary) for _ in range(300)) for _ in range(80)]
    lists = [" | ".join(rng.choice(vocabulary[:200]) for _ in range(230)) for _ in range(20)]
    others = [" ".join(rng.choice(vocabulary) for _ in range(300)) for _ in range(40)] + ["", None, "short and new " * 2]
    rows = [(i, t) for i, t in enumerate(sound + sound[:1] * 60 + lists + others)]
    judged = rules.apply_rules(spark.createDataFrame(rows, "id int, text string").withColumn("n_bytes", F.octet_length("text")), "text")
    limits = rules.usual_ratios(judged.where("id < 140"))
    found = {r.id: (r.kept, r.base_failed) for r in rules.keep_usual(judged, limits).collect()}
    assert len(found) == len(rows)
    assert all(kept for i, (kept, _) in found.items() if i < 140 or 160 <= i < 200)
    assert not any(found[i][0] for i in range(140, 160)) and not any(failed for i, (_, failed) in found.items() if i < 200)
    none = rules.keep_usual(judged, rules.usual_ratios(judged.limit(0)))  # without sound texts the fixed limits decide
    assert {r.id: r.kept for r in none.collect()} == {r.id: r.kept for r in judged.collect()}


def test_only_drawings_with_content_are_skipped():
    def texts(html):
        return [piece.text for piece in html_text.pieces(html)]

    for tag in ('<svg/>', '<svg class="icon" />', "<svg hidden/>", '<math id="a=b"/>', '<SVG width="1"/>'):
        assert texts(f"<p>one{tag}two</p>") == ["one", "two"]
    for tag in ("<svg>", "<svg class=icon/>"):  # this slash is part of the class name
        assert texts(f"<p>one{tag}drawn</svg>two</p>") == ["one", "two"]
        assert texts(f"<p>one{tag}drawn") == ["one"]


def test_main_text_of_pages(spark):
    page = """<html><head><title>no</title></head><body class="has-sidebar"><div id=nav><a>x</a> <a>y</a></div>
    <div class="main-content"><h1>T&eacute;st</h1><p>One <b>t</b>wo&nbsp;three.<p>Four<script>a<b</script> five
    <!-- <p>no --> six<div class="ad-box">buy</div><ul><li><a href=x>see this</a></ul><p>end.</div>
    <section class="user-comments"><p>I think that this comment is long enough to matter, really long</section><footer>c</footer>"""
    text = "Tést One two three. Four five six see this end."
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "only text &lt;"), (5, "<p>" * 5000 + "deep"), (6, "<div")], "id int, html string")
    found = {r.id: r.main_text for r in html_text.extract_main_text(pages, "html").collect()}
    assert found == {1: text, 2: "", 3: "", 4: "only text <", 5: "deep", 6: "<div"}
    for labelled in html_text.PAGES[:4]:
        found = html_text.main_text(labelled, html_text.default_weights())
        assert not any(w in found for w in ("Share", "Buy", "rights", "cookies", "Great bread"))


def test_stray_quotes_and_open_tags_leave_no_markup():
    def texts(html):
        return [piece.text for piece in html_text.pieces(html)]
    assert texts('one <a title="5" tall">two</a> three') == ["one ", "two", " three"]
    assert texts("<a title = 'a > b' x>two</a>") == ["two"]
    assert texts('five <a href="x') == ['five <a href="x']
    assert "".join(texts("1 < 2 <3")) == "1 < 2 <3"


def test_large_broken_pages_are_read_in_one_pass():
    """Each page has about a megabyte; reading it anew for every tag would take hours."""
    words = "some words of the main text of this page, which is long enough to be found. "
    weights = html_text.default_weights()
    start = time.process_time()
    assert html_text.main_text("<div>" * 90_000 + words + "</div>" * 90_000, weights) == words.strip()
    for open_tag in ("<a ", "<head>", '<a b="', "<a b='x"):
        assert html_text.main_text(f"<p>{words}</p>" + open_tag * (1_000_000 // len(open_tag)), weights)
    assert time.process_time() - start < 60


def test_only_letters_tell_a_language():
    assert [language.gram_counts(t) is None for t in ("😀😀", "！？", "１２", "", None, "日本語", "한국어", "é")] == [True] * 5 + [False] * 3
