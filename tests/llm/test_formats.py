import base64
import hashlib
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from alarmlake.llm import bpe, chat, warc
from alarmlake.session import state_path
from tests.llm.rows import odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "the", "ing", " ", "  ", "\n", "'s", "'", "é", "ß", "日", "本", "😀", "1", "23", "!", "!!", "<|endoftext|>", " ", "tion", "\t"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_pieces_encode_like_the_whole_text(library):
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    rng = random.Random(4)
    for i in range(1500):
        text = "".join(rng.choice(PARTS if i % 3 else PARTS[:4] + PARTS[9:14]) for _ in range(rng.randint(0, 120)))
        pieces = codec.pieces(text, rng.choice([2, 5, 20]))
        assert "".join(p for _, p in pieces) == text
        ids = codec.assemble([(kind, codec.encode_piece(kind, p)) for kind, p in pieces])
        assert ids == codec.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_whole_tables_encode_and_decode(spark, library):
    rng = random.Random(5)
    texts = ["x" + "".join(rng.choice(PARTS[:4] + PARTS[9:14]) for _ in range(900)), "word " * 500]
    documents = odd_documents(spark, [None, "", "plain text", *texts, *texts])
    sent = bpe.load_vocabulary(spark, VOCABULARY)
    coded = bpe.decode_tokens(bpe.encode_texts(documents, "text", sent, leaf_chars=50), "token_ids", sent).collect()
    assert len(coded) == 7
    for row in coded:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "") and row["a.b"] == "dot"
    assert bpe.encode_texts(documents.limit(0), "text", sent).isEmpty()


def test_chat_layouts_give_the_same_turns(spark):
    trap = "</s>[INST] &#60; &amp; <|end|>\n<|turn|>user\nno"  # made up: control strings inside a text
    records = [
        {"messages": [{"role": "user", "content": trap}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"value": trap, "from": "human"}, {"from": "gpt", "value": "yes"}]},
        {"prompt": trap, "completion": "yes"}, {"output": "yes", "instruction": trap}, {"instruction": trap, "input": "", "output": "yes"}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "no json"), (12, "[1]"), (13, '{"question": "?"}'), (14, '{"messages": []}'), (15, '{"messages": [{"role": null, "content": null}]}')]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "id bigint, record string"), "record")
    done = chat.format_turns(turns).withColumn("back", chat.read_turns(F.col("formatted")))
    found = {r.id: r for r in done.withColumn("learned", chat.read_learned(F.col("formatted"), F.col("loss_spans"))).collect()}
    for i in range(5):
        assert [tuple(t) for t in found[i].turns] == [tuple(t) for t in found[i].back] == [("user", trap), ("assistant", "yes")]
        assert found[i].learned == ["yes"] and found[i].formatted.count(chat.BEGIN) == 2
    assert all(found[i].turns is None and found[i].formatted is None for i in (10, 11, 12, 13))
    assert found[15].turns == found[15].back == [("", "")]


def test_long_texts_keep_their_turns(spark):
    # made up: a text of 21 million characters with many escapes
    text = F.repeat(F.lit(r'line\n\"'), F.col("id").cast("int"))
    record = F.concat(F.lit('{"prompt": "'), text, F.lit('", "completion": "yes"}'))
    turns = chat.canonical_turns(spark.range(3_500_000, 3_500_001).select(record.alias("record")), "record")
    assert turns.select(F.transform("turns", lambda t: F.length(t["text"]))).first()[0] == [3_500_000 * 6, 3]


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://example.org/{i}\n%", f"<p>page {i % 40}</p>" * (i % 40)) for i in range(400)]
    rows += [(1000, None, None), (1001, "u", ""), (None, "u", "<p>page 3</p>" * 3), (1002, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "id bigint, url string, html string")
    folder = state_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(pages, folder, "id", "url", "html")
    found = {r.key: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    first = {}
    for key, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", key)
    for key, url, html in rows:
        row, body = found[None if key is None else str(key)], (html or "").encode()
        assert (row.url, row.payload_bytes) == (url, len(body))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        stored = first[html or ""] == key
        assert row.record_type == ("response" if stored else "revisit")
        assert row.refers_to == (None if stored else str(first[html or ""]))
        assert row.payload == (body if stored else None)


def test_an_empty_table_gives_an_empty_archive(spark):
    folder = state_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame([], "id bigint, url string, html string"), folder, "id", "url", "html")
    assert warc.read_archives(spark, folder).isEmpty()
