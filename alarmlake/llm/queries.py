"""The text operators applied to whole tables: ``job(spark, root)`` over a folder of Parquet tables.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic), benchmark (item_id,
text), pages (page_id, url, html) and conversations (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmlake.llm import alignment, bpe, decontaminate, html_text, language, mixing, phrases, quality, rules, simhash, toxicity, warc
from alarmlake.llm.text import labelled_sample, sample_texts
from alarmlake.session import materialize, state_path
from alarmlake.sources.tables import read_table

# A document stays if it reaches the lowest sound grade with at least this chance.
LEAST_QUALITY = 0.5
# A document is toxic from this chance on.
TOXIC = 0.5


def fold(key: str, folds: int) -> Column:
    """A fixed fold number from 0 on for each document, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.GradeModel:
    """A grade model fitted on a bounded sample of the rated documents."""
    sample = sample_texts(docs, quality.graded_labels(labels), "grade", quality.TEXTS_PER_GRADE)
    return quality.fit_grades([t for t, _ in sample], [g for _, g in sample])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity network trained on a bounded sample of the labelled documents."""
    sample = sample_texts(docs, labels, "toxic", toxicity.TEXTS_PER_LABEL)
    return toxicity.train([t for t, _ in sample], [y for _, y in sample])


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of each document, and whether it is good enough for training."""
    docs = read_table(spark, root, "documents")
    graded = quality.grade_texts(docs, "text", quality_model(docs, read_table(spark, root, "labels")))
    return graded.select("doc_id", "expected_grade", "tail_probability",
                         (F.col("tail_probability") >= LEAST_QUALITY).alias("accepted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document. The network learns from four fifths of the labelled documents;
    ``held_out`` marks the others, on which its accuracy can be measured."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity_model(docs, labels.where(fold("doc_id", 5) != 0))
    return (toxicity.score_toxicity(docs, "text", model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the number of edited words and the place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text")
    return found.select("doc_id", "item_id", "edits", "first_word")


def token_ids(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them.

    ``vocabulary`` is a ``tokenizers`` JSON file, by default that for 50,000 bytes pairs in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    sent = bpe.load_vocabulary(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.decode_tokens(bpe.encode_texts(docs, "text", sent), "token_ids", sent)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document. The model learns from three quarters of the documents
    with a known language; ``held_out`` marks the others, on which its accuracy can be measured."""
    docs = read_table(spark, root, "documents")
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (fold("doc_id", 4) != 2))
    chosen = labelled_sample(known.select("doc_id", "text", "lang"), "doc_id", "lang", language.TEXTS_PER_LANGUAGE)
    sample = sorted((r["text"], r["lang"]) for r in chosen.collect())
    model = language.train(sample, language.inverse_frequencies(known, "text"))
    return language.identify(docs, "text", model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives hold, without the contents."""
    folder = state_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(read_table(spark, root, "pages"), folder, "page_id", "url", "html")
    found = warc.read_archives(spark, folder, payloads=False)
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and compression ratios of each document, and whether it passes the quality rules.

    How well sound texts of a length compress is learned from all documents labelled as good.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.octet_length("text").alias("n_bytes"))
    judged = materialize(rules.apply_rules(docs, "text").drop("text"))
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    kept = rules.keep_usual(judged, rules.usual_ratios(judged.join(good, "doc_id", "left_semi")))
    return kept.select("doc_id", *[c for c in kept.columns if c not in ("doc_id", "n_bytes")], "n_bytes")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"), "html")
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix takes from each document.

    In the order of their names, null last, the sources weigh 3, 1, 2, 3, 1, 2 and so on. The mix has half
    as many words again as all documents, and repeats no source more than twice.
    """
    docs = read_table(spark, root, "documents")
    sized = mixing.sized_documents(docs, "doc_id", "text", "source")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"))
    weighted = sources.withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (number - 1) % 3 + 1))
    targets = materialize(mixing.share_targets(weighted, share=1.5, most=2.0))
    taken = mixing.taken_words(sized, mixing.mix_sources(sized, targets, passes=2))
    known = targets.select(F.struct("source").alias("of"), F.col("size").alias("source_size"), "target")
    return taken.withColumn("of", F.struct("source")).join(known, "of").select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, of those that occur 30 times or more."""
    return phrases.top_phrases(read_table(spark, root, "documents"), "text", "lang", least=30, top=2000)


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its matches are.

    ``tokenizers`` is the folder of both tokenizers, by default that named by TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    both = alignment.load_tokenizers(spark, *[os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    found = alignment.align_texts(read_table(spark, root, "documents"), "doc_id", "text", both)
    # only the digests of the groups are kept, as both joins below read the table again
    digest = F.when(F.col("a").isNull(), F.coalesce(F.sha2("groups", 256), F.lit("")))
    kept = alignment.written(found.withColumn("groups", digest))
    scored = alignment.score_documents(kept, materialize(alignment.count_links(kept)))
    return scored.select(F.col("key").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))
