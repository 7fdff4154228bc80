"""Product collection jobs: search, sort, paging, document changes, SQL over a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmlake.functions import text
from alarmlake.operators import documents, search
from alarmlake.sources.tables import read_table

DOC_COLUMNS = ["product_id", "title", "category", "price", "images", "version"]

# Average price per category rounded to one decimal, halves up, through a view and a named
# rounding function (registered by register_rounding).
ROUNDED_AVERAGE_SQL = """
SELECT category, round_half_up_1(avg(price)) AS avg_price, count(price) AS priced
FROM product_docs
GROUP BY category
"""


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_docs")


def _changes(spark: SparkSession, root: str, op: str | None = None) -> DataFrame:
    ch = documents.distinct_changes(read_table(spark, root, "doc_changes"))
    return ch.where(F.col("op") == op) if op else ch


def match_all_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product with the total hit count."""
    return search.match_all(_docs(spark, root))


def get_products_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Products whose id is among the ids of update changes."""
    return search.get_ids(_docs(spark, root), _changes(spark, root, "update"), "product_id")


def max_product_price(spark: SparkSession, root: str) -> DataFrame:
    """The largest price and how many products have one."""
    return search.field_max(_docs(spark, root), "price")


def sort_products_by_price(spark: SparkSession, root: str) -> DataFrame:
    """All products by price descending, missing prices last, ties by id, numbered from 1."""
    return search.sort_by(_docs(spark, root), "price", "product_id").select("position", "product_id", "price")


def page_products(spark: SparkSession, root: str, offset: int = 20, size: int = 10) -> DataFrame:
    """One page of products in id order."""
    out = search.page(_docs(spark, root), [F.col("product_id").asc()], offset, size)
    return out.select(F.col("position").cast("long"), "product_id", "title")


def price_range_products(spark: SparkSession, root: str, gte: float = 100, lt: float = 500) -> DataFrame:
    """Products priced in ``[gte, lt)``."""
    return search.in_range(_docs(spark, root), "price", gte, lt).select("product_id", "title", "price")


def bool_filter_products(spark: SparkSession, root: str) -> DataFrame:
    """Title must have token 'pro', category must not be 'audio'; price >= 1000 only scores."""
    docs = _docs(spark, root)
    must = [text.has_any_token(F.col("title"), "pro")]
    must_not = [F.col("category") == "audio"]
    should = [F.col("price") >= 1000]
    return search.bool_filter(docs, must, must_not, should).select(
        "product_id", "title", "category", "price", "should_hit")


def match_title_search(spark: SparkSession, root: str, query: str = "Max 耳机") -> DataFrame:
    """Products whose title shares a token with the query."""
    return search.match(_docs(spark, root), "title", query).select("product_id", "title", "matched")


def highlight_title_matches(spark: SparkSession, root: str, query: str = "pro max", pre: str = "<em>",
                            post: str = "</em>") -> DataFrame:
    """Matching titles with matched tokens wrapped in tags."""
    return search.highlight(_docs(spark, root), "title", query, pre, post).select("product_id", "highlighted")


def fuzzy_title_search(spark: SparkSession, root: str, term: str = "phone", edits: int = 2) -> DataFrame:
    """Products with a title token within two edits of the term (a swap is one edit)."""
    return search.fuzzy(_docs(spark, root), "product_id", "title", term, edits).select(
        "product_id", "title", "best_distance")


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common categories with document counts."""
    return search.top_terms(_docs(spark, root), "category", 10)


def register_rounding(spark: SparkSession) -> None:
    """Registers ``round_half_up_1(x)``: one decimal, halves toward positive infinity."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION round_half_up_1(x DOUBLE) RETURNS DOUBLE "
              "RETURN floor(x * 10 + 0.5) / 10.0")


def rounded_average_sql(spark: SparkSession, root: str) -> DataFrame:
    """Average price per category through SQL over a registered view."""
    _docs(spark, root).createOrReplaceTempView("product_docs")
    register_rounding(spark)
    return spark.sql(ROUNDED_AVERAGE_SQL)


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Products after applying whole-document index changes (last write per id wins)."""
    return documents.upsert(_docs(spark, root), _changes(spark, root, "index"))


def patch_products(spark: SparkSession, root: str) -> DataFrame:
    """Products after applying partial updates to supplied fields."""
    return documents.patch(_docs(spark, root), _changes(spark, root, "update"))


def unknown_update_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of partial updates that match no product."""
    return documents.unknown_ids(_docs(spark, root), _changes(spark, root, "update"))


def updates_to_absent_products(spark: SparkSession, root: str) -> DataFrame:
    """Update changes that find no product when the change log is applied in sequence order."""
    return documents.updates_to_absent(_docs(spark, root), _changes(spark, root))


def delete_products(spark: SparkSession, root: str) -> DataFrame:
    """Products not deleted by id."""
    return documents.delete_ids(_docs(spark, root), _changes(spark, root, "delete")).select(*DOC_COLUMNS)


def delete_matching_products(spark: SparkSession, root: str, values=("network", "camera")) -> DataFrame:
    """Products whose category is not in the list."""
    return documents.delete_matching(_docs(spark, root), "category", list(values)).select(*DOC_COLUMNS)


def apply_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products after the whole change log, applied in sequence order."""
    return documents.apply_log(_docs(spark, root), _changes(spark, root))


def document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each product; ``documents.as_of`` gives the collection after any change."""
    return documents.document_states(_docs(spark, root), _changes(spark, root))


def ranked_title_search(spark: SparkSession, root: str, queries: tuple[str, ...] = ("Pro Max", "phone 128GB", "耳机")) -> DataFrame:
    """The ten most relevant products for each query, by their titles."""
    return search.ranked(_docs(spark, root), "product_id", "title", queries)


def collection_admin(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Creates a product table if absent, loads the products into it, describes it, and drops it.

    Returns one row per column (name and type) with the number of documents the table held.
    The table is external at ``location`` (default: below the shared checkpoint folder), so
    dropping it leaves the written files in place.
    """
    import uuid

    from alarmlake.operators.admin import describe_table, drop_table, ensure_table, load_table
    from alarmlake.session import state_path
    name = "product_docs_admin_" + uuid.uuid4().hex[:8]
    docs = _docs(spark, root)
    ensure_table(spark, name, docs.schema, location or state_path(spark, "tables", name))
    rows = load_table(spark, name, docs)
    described = describe_table(spark, name).withColumn("docs", F.lit(rows).cast("long"))
    drop_table(spark, name)
    return described


# Equivalent SQL (DuckDB dialect, tables as views) stating what the jobs above return.
MATCH_ALL_PRODUCTS_SQL = "SELECT *, count(*) OVER () AS total_hits FROM product_docs"

GET_PRODUCTS_BY_ID_SQL = """
SELECT * FROM product_docs WHERE product_id IN (SELECT product_id FROM doc_changes WHERE op = 'update')
"""

MAX_PRODUCT_PRICE_SQL = "SELECT max(price) AS max_price, count(price) AS priced FROM product_docs"

SORT_PRODUCTS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS position, product_id, price FROM product_docs
"""

PAGE_PRODUCTS_SQL = """
SELECT position, product_id, title FROM (
  SELECT row_number() OVER (ORDER BY product_id) - 1 AS position, product_id, title FROM product_docs)
WHERE position >= 20 AND position < 30
"""

PRICE_RANGE_PRODUCTS_SQL = "SELECT product_id, title, price FROM product_docs WHERE price >= 100 AND price < 500"

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY docs DESC, category) AS INTEGER) AS rank, category, docs FROM (
  SELECT category, count(*) AS docs FROM product_docs WHERE category IS NOT NULL GROUP BY 1
  ORDER BY docs DESC, category LIMIT 10)
"""

ROUNDED_AVERAGE_ORACLE_SQL = """
SELECT category, floor(avg(price) * 10 + 0.5) / 10.0 AS avg_price, count(price) AS priced
FROM product_docs GROUP BY category
"""

DELETE_PRODUCTS_SQL = """
SELECT * FROM product_docs WHERE product_id NOT IN (SELECT product_id FROM doc_changes WHERE op = 'delete')
"""

DELETE_MATCHING_PRODUCTS_SQL = """
SELECT * FROM product_docs WHERE category IS NULL OR category NOT IN ('network', 'camera')
"""

UPSERT_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM doc_changes WHERE op = 'index'),
l AS (SELECT product_id, arg_max(c, change_seq) AS r FROM c GROUP BY 1)
SELECT coalesce(d.product_id, l.product_id) AS product_id,
  CASE WHEN l.r IS NULL THEN d.title ELSE l.r.title END AS title,
  CASE WHEN l.r IS NULL THEN d.category ELSE l.r.category END AS category,
  CASE WHEN l.r IS NULL THEN d.price ELSE l.r.price END AS price,
  CASE WHEN l.r IS NULL THEN d.images ELSE l.r.images END AS images,
  l.r.change_seq AS last_seq
FROM product_docs d FULL OUTER JOIN l ON d.product_id = l.product_id
"""

PATCH_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM doc_changes WHERE op = 'update'),
u AS (SELECT product_id, count(*) AS updates,
  arg_max({'v': title}, change_seq) FILTER (WHERE list_contains(supplied, 'title')) AS t,
  arg_max({'v': category}, change_seq) FILTER (WHERE list_contains(supplied, 'category')) AS k,
  arg_max({'v': price}, change_seq) FILTER (WHERE list_contains(supplied, 'price')) AS p,
  arg_max({'v': images}, change_seq) FILTER (WHERE list_contains(supplied, 'images')) AS i
  FROM c GROUP BY 1)
SELECT d.product_id,
  CASE WHEN u.t IS NULL THEN d.title ELSE u.t.v END AS title,
  CASE WHEN u.k IS NULL THEN d.category ELSE u.k.v END AS category,
  CASE WHEN u.p IS NULL THEN d.price ELSE u.p.v END AS price,
  CASE WHEN u.i IS NULL THEN d.images ELSE u.i.v END AS images,
  coalesce(u.updates, 0) AS updates
FROM product_docs d LEFT JOIN u ON d.product_id = u.product_id
"""

_CHANGES_SQL = "c AS (SELECT DISTINCT ON (change_seq) * FROM doc_changes)"

UNKNOWN_UPDATE_IDS_SQL = f"""WITH {_CHANGES_SQL}
SELECT DISTINCT product_id FROM c WHERE op = 'update' AND product_id NOT IN (SELECT product_id FROM product_docs)
"""

_RESETS_SQL = f"""{_CHANGES_SQL},
rs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY change_seq DESC) AS rn
                      FROM c WHERE op IN ('index', 'delete')) WHERE rn = 1)"""

APPLY_PRODUCT_CHANGES_SQL = f"""WITH {_RESETS_SQL},
u AS (SELECT c.* FROM c LEFT JOIN rs ON rs.product_id = c.product_id
      WHERE c.op = 'update' AND (rs.change_seq IS NULL OR c.change_seq > rs.change_seq)),
uf AS (SELECT product_id, max(change_seq) AS last_upd,
  arg_max({{'v': title}}, change_seq) FILTER (WHERE list_contains(supplied, 'title')) AS t,
  arg_max({{'v': category}}, change_seq) FILTER (WHERE list_contains(supplied, 'category')) AS k,
  arg_max({{'v': price}}, change_seq) FILTER (WHERE list_contains(supplied, 'price')) AS p,
  arg_max({{'v': images}}, change_seq) FILTER (WHERE list_contains(supplied, 'images')) AS i
  FROM u GROUP BY 1),
st AS (SELECT coalesce(d.product_id, rs.product_id) AS product_id,
  CASE WHEN rs.product_id IS NOT NULL THEN rs.op = 'index' ELSE d.product_id IS NOT NULL END AS present,
  CASE WHEN rs.product_id IS NOT NULL THEN rs.title ELSE d.title END AS title,
  CASE WHEN rs.product_id IS NOT NULL THEN rs.category ELSE d.category END AS category,
  CASE WHEN rs.product_id IS NOT NULL THEN rs.price ELSE d.price END AS price,
  CASE WHEN rs.product_id IS NOT NULL THEN rs.images ELSE d.images END AS images,
  CASE WHEN rs.op = 'index' THEN rs.change_seq END AS reset_seq
  FROM product_docs d FULL OUTER JOIN rs ON d.product_id = rs.product_id)
SELECT st.product_id,
  CASE WHEN uf.t IS NULL THEN st.title ELSE uf.t.v END AS title,
  CASE WHEN uf.k IS NULL THEN st.category ELSE uf.k.v END AS category,
  CASE WHEN uf.p IS NULL THEN st.price ELSE uf.p.v END AS price,
  CASE WHEN uf.i IS NULL THEN st.images ELSE uf.i.v END AS images,
  greatest(st.reset_seq, uf.last_upd) AS last_seq
FROM st LEFT JOIN uf ON uf.product_id = st.product_id WHERE st.present
"""

UPDATES_TO_ABSENT_PRODUCTS_SQL = f"""WITH {_CHANGES_SQL},
u AS (SELECT * FROM c WHERE op = 'update'),
prior AS (SELECT u.product_id, u.change_seq,
            (SELECT r.op FROM c r WHERE r.product_id = u.product_id AND r.op IN ('index', 'delete')
               AND r.change_seq < u.change_seq ORDER BY r.change_seq DESC LIMIT 1) AS last_op
          FROM u)
SELECT product_id, change_seq FROM prior
WHERE CASE WHEN last_op IS NOT NULL THEN last_op <> 'index'
           ELSE product_id NOT IN (SELECT product_id FROM product_docs) END
"""

# Tokens in RE2 syntax: a Han character alone, or a run of letters (other than Han) and digits.
_TOKEN_RE = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+"
_PIECE_RE = _TOKEN_RE + r"|[^\p{L}\p{Nd}\p{Han}]+"


def _tokens_sql(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '{_TOKEN_RE}')"


MATCH_TITLE_SEARCH_SQL = f"""
WITH t AS (SELECT product_id, title, {_tokens_sql('title')} AS toks FROM product_docs),
q AS (SELECT list_distinct({_tokens_sql("'Max 耳机'")}) AS qt)
SELECT product_id, title, CAST(len(list_filter(qt, lambda x: list_contains(toks, x))) AS INTEGER) AS matched
FROM t, q WHERE len(list_filter(qt, lambda x: list_contains(toks, x))) > 0
"""

BOOL_FILTER_PRODUCTS_SQL = f"""
SELECT product_id, title, category, price, coalesce(price >= 1000, false) AS should_hit FROM product_docs
WHERE list_contains({_tokens_sql('title')}, 'pro') AND category IS DISTINCT FROM 'audio'
"""

HIGHLIGHT_TITLE_MATCHES_SQL = f"""
WITH q AS (SELECT list_distinct({_tokens_sql("'pro max'")}) AS qt)
SELECT product_id,
  array_to_string(list_transform(regexp_extract_all(title, '{_PIECE_RE}'),
                                 lambda p: CASE WHEN list_contains(qt, lower(p)) THEN '<em>' || p || '</em>' ELSE p END), '')
    AS highlighted
FROM product_docs, q WHERE len(list_filter(qt, lambda x: list_contains({_tokens_sql('title')}, x))) > 0
"""

RANKED_TITLE_SEARCH_SQL = f"""
WITH t AS (SELECT product_id, title, {_tokens_sql('title')} AS toks FROM product_docs),
d AS (SELECT *, len(toks) AS size FROM t WHERE len(toks) > 0),
a AS (SELECT count(*) AS docs, avg(size) AS mean FROM d),
q AS (SELECT query, unnest(list_distinct({_tokens_sql('query')})) AS tok FROM (SELECT unnest(['Pro Max', 'phone 128GB', '耳机']) AS query)),
m AS (SELECT query, tok, product_id, title, size, len(list_filter(toks, lambda x: x = tok)) AS f
      FROM d JOIN q ON list_contains(toks, tok)),
n AS (SELECT *, count(*) OVER (PARTITION BY query, tok) AS n FROM m),
s AS (SELECT query, product_id, title, round(sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score FROM n, a GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, title, score
FROM s QUALIFY rank <= 10
"""
