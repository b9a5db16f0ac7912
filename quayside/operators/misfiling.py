"""Detect files that were delivered to another table's folder.

A naive Bayes classifier predicts each line's table from its tokens. Counts from the line's own file
are excluded (leave-one-out), so that a misfiled file cannot bias its folder's model toward itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join, materialized_lookup_join
from quayside.operators.line_classifier import SMOOTHING, TOKEN_BUCKETS, line_tokens
from quayside.sources.scratch import ScratchTable

_PATTERN_COLUMNS = ["file_id", "table_name", "tokens", "lines"]


def _predict_pattern_tables(patterns: DataFrame) -> DataFrame:
    """Return the ``predicted_table`` for each token pattern in each file.

    A table is a candidate only if its other files contain most of the pattern's tokens.
    """
    tokens = patterns.withColumn("token", F.explode("tokens"))
    file_counts = tokens.groupBy("file_id", "token").agg(
        F.sum("lines").alias("own_count")
    )
    table_counts = tokens.groupBy("token", F.col("table_name").alias("candidate")).agg(
        F.sum("lines").alias("count")
    )
    candidate_counts = F.collect_list(F.struct("candidate", "count")).alias("counts")
    vocabulary = table_counts.groupBy("token").agg(candidate_counts)
    is_current_table = F.col("candidate") == F.col("table_name")
    other_count = F.col("count") - F.when(
        is_current_table, F.col("own_count")
    ).otherwise(0)
    evidence = (
        materialized_lookup_join(
            materialized_lookup_join(tokens, file_counts, ["file_id", "token"]),
            vocabulary,
            ["token"],
        )
        .select("*", F.inline("counts"))
        .filter(other_count > 0)
        .groupBy(*_PATTERN_COLUMNS, "candidate")
        .agg(
            F.sum(F.log1p(other_count / SMOOTHING)).alias("evidence"),
            F.count("*").alias("shared"),
        )
        .filter(2 * F.col("shared") > F.size("tokens"))
    )

    token_total = F.sum(F.col("lines") * F.size("tokens"))
    file_totals = patterns.groupBy("file_id").agg(token_total.alias("own_volume"))
    table_totals = patterns.groupBy("table_name").agg(token_total.alias("host_volume"))
    with_totals = lookup_join(
        lookup_join(evidence, file_totals, ["file_id"]), table_totals, ["table_name"]
    )
    with_totals = lookup_join(
        with_totals, table_totals.toDF("candidate", "volume"), ["candidate"]
    )
    other_total = F.col("volume") - F.when(
        is_current_table, F.col("own_volume")
    ).otherwise(0)
    log_normalizer = F.size("tokens") * F.log(other_total + SMOOTHING * TOKEN_BUCKETS)
    score = F.struct(
        F.log(other_total) + F.col("evidence") - log_normalizer, "candidate"
    )
    return (
        with_totals.filter("host_volume > own_volume")
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.max_by("candidate", score).alias("predicted_table"))
    )


def find_misfiled_files(lines: DataFrame) -> DataFrame:
    """Return files in which more than half of the lines are predicted to belong to one other table.

    ``lines`` must have ``file_id``, ``table_name`` and ``line_text``. It is scanned once, and lines
    with the same tokens in a file are classified together. A table's only file has no baseline to
    compare against and is never reported.
    """
    grouped = lines.groupBy("file_id", "table_name", line_tokens().alias("tokens"))
    patterns = ScratchTable(
        grouped.agg(F.count("*").alias("lines")), "line-patterns"
    ).rows
    predictions = patterns.join(
        _predict_pattern_tables(patterns), _PATTERN_COLUMNS, "left"
    )
    votes = predictions.groupBy("file_id", "table_name", "predicted_table").agg(
        F.sum("lines").alias("predicted_lines")
    )
    share = F.col("predicted_lines") / F.sum("predicted_lines").over(
        Window.partitionBy("file_id")
    )
    return votes.withColumn("share", share).filter(
        "share > 0.5 AND predicted_table != table_name"
    )
