"""Jobs that detect text overlap between documents, or between documents and a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus, read_texts
from quayside.llm.decontamination import find_benchmark_overlap
from quayside.llm.near_duplicates import Similarity, near_duplicate_groups
from quayside.llm.substrings import remove_repeated_passages


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document remains after removing all duplicated 35-word spans."""
    deduplicated = remove_repeated_passages(read_texts(spark, data_dir), window=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
starts AS (SELECT *, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM runs),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_LOWER_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        read_texts(spark, data_dir), Similarity(shingle_words=2)
    )


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM words QUALIFY place < n OR n = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_benchmark_overlap(
        read_texts(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


DECONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
places AS (SELECT *, unnest(range(1, len(w) + 1)) AS place FROM texts),
windows AS (
    SELECT id AS item_id, least(len(w), 10) AS n, w[place:place + 9] AS run
    FROM places WHERE is_item AND (place = 1 OR place + 9 <= len(w))),
ahead AS (SELECT id, place, w[place:place + 9] AS words FROM places WHERE NOT is_item),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM ahead JOIN windows ON words[1] = run[1] AND words[:n] = run)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""
