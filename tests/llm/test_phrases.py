"""Chunked phrase counts and scores against counting every phrase of every text."""

import random
import re
from collections import Counter

from alarmlake.llm import phrases


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def plain_phrases(rows, least, top=2000):
    """The same result from counting every phrase in memory."""
    counts, totals, found = Counter(), Counter(), []
    for text, lang in rows:
        for words in plain_words(text):
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", tuple(words[i:i + n])] += 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = set()
    for (lang, words), f in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                if 100 * f >= 80 * counts[lang, words[i:i + n]]:
                    covered.add((lang, words[i:i + n]))
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_texts(seed, n=300):
    """Random texts with repeated passages, odd blanks and signs, and null texts and languages."""
    rng = random.Random(seed)
    words = ["a", "b", "New", "new", "York", "é", "ÉT", "日本", "x y", "in", "of", "the", "state"] + [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(words, k=90)) + "."
    texts = [(None, "en"), ("", None), (" \t\n", "fr"), (".,;", "en"), ("the " * 3000, "en"), ("alone", "xx")]
    for _ in range(n):
        parts = [rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\v", "\r\n"]) for _ in range(rng.randrange(80))]
        texts.append(("".join(parts) + passage * rng.randrange(3), rng.choice(["en", "en", "fr", None, "und"])))
    return texts + texts[:50]


def test_chunks_hold_each_word_once_and_share_three_more():
    texts = [t for t, _ in made_up_texts(5)]
    chunks = phrases.chunks_of(texts)
    own = [re.split(rb"[ \n]", c[:-1].split(b"\r")[0]) for c in chunks]
    assert [w for words in own for w in words] == [w.encode() for t in texts for piece in plain_words(t) for w in piece]
    assert all(len(c[:-1].split(b"\r")[1].split(b" ")) <= 3 for c in chunks if b"\r" in c)
    assert len(set(chunks)) < 0.8 * len(chunks)


def test_top_phrases_match_plain_counting(spark):
    rows = made_up_texts(7)
    docs = spark.createDataFrame([(t, x, "mine") for t, x in rows], "text string, lang string, phrase string").repartition(3)
    for top in (2000, 5):
        found = phrases.top_phrases(docs, "text", "lang", least=6, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, 6, top))
        assert len(found) > 10


def test_phrases_that_cross_chunks_count_in_any_division_into_blocks(spark):
    """Each partition packs a block of its own, so that a chunk and the next one often lie in different blocks."""
    rng = random.Random(3)
    passages = [" ".join(f"p{i}w{j}" for j in range(200)) for i in range(5)]  # each word stands in one place only
    rows = [(p, "en") for p in passages for _ in range(rng.randrange(6, 9))]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = phrases.top_phrases(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", least=6).collect()
    finally:
        spark.conf.set(coalesce, "true")
    assert sorted(map(tuple, found)) == sorted(plain_phrases(rows, 6))


def test_empty_tables_have_no_phrases(spark):
    assert phrases.top_phrases(spark.createDataFrame([], "text string, lang string"), "text", "lang").count() == 0
