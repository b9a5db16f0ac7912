"""Anomaly detection for data files: learn per-table baselines and rank new files against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.convert import fails, is_finite, to_double
from quayside.functions.padding import is_blank
from quayside.operators.records import with_fields
from quayside.sources.archive import LandingArchive

MEASURE_KEYS = ["table_name", "measure"]

# A source gets its own baseline once it has this many files; until then it uses the table's.
MIN_FILES_PER_SOURCE = 3

# The smallest meaningful change in each measure, which acts as the unit of deviation when past
# files have no variance. Line counts, lengths and amount magnitudes are measured on a log scale.
_RESOLUTIONS = {
    "log_lines": 0.25,
    "lost_share": 0.01,
    "blank_share": 0.01,
    "failed_share": 0.01,
    "log_length": 0.05,
    "log_amount": 0.1,
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _measure_struct(
    kind: str, value: Column, sampling_variance: Column, column_name: Column
) -> Column:
    return F.struct(
        F.concat_ws(" of ", F.lit(kind), column_name).alias("measure"),
        value.alias("value"),
        (sampling_variance + _RESOLUTIONS[kind] ** 2).alias("noise"),
    )


def _variance_of_mean(variance: Column, count: Column) -> Column:
    """Estimate the variance of the mean, adding one pseudo-outlier as smoothing.

    This keeps a small sample of identical values from producing zero variance.
    """
    return F.try_divide(variance + F.try_divide(F.lit(1), count), count)


def compute_file_measures(archive: LandingArchive) -> DataFrame:
    """Return one row per data file and ``measure``, with its ``value`` and ``noise`` variance.

    File-level measures cover volume and lost lines. Column-level measures cover blanks, conversion
    failures, value lengths and amount magnitudes. All are computed in a single scan.
    """
    lines_df = with_fields(archive.table_lines(), archive.delimiter)
    # A line with the wrong field count has no cells, and is counted under a null column name.
    exploded_columns = F.inline_outer(
        F.when(F.size("fields") == F.col("width"), F.col("picked"))
    )
    cell_measures = {
        "blank_share": is_blank("raw").cast("double"),
        "failed_share": fails("raw", "conversion").cast("double"),
        "log_length": F.log(F.length(F.trim("raw"))),
        "log_amount": F.when(is_finite("amount"), F.log1p(F.abs("amount"))),
    }
    column_name = F.col("column_name")
    column_measures = (
        _measure_struct(
            kind,
            F.avg(kind),
            _variance_of_mean(F.var_pop(kind), F.count(kind)),
            column_name,
        )
        for kind in cell_measures
    )
    column_stats_df = (
        lines_df.select("file_id", "fields", exploded_columns)
        .withColumn("raw", F.get("fields", "position"))
        .withColumn("amount", F.when(F.col("conversion") == "double", to_double("raw")))
        .withColumns(cell_measures)
        .groupBy("file_id", column_name)
        .agg(F.count("*").alias("lines"), F.array(*column_measures).alias("measures"))
    )
    file_stats_df = column_stats_df.groupBy("file_id").agg(
        F.max(F.when(column_name.isNull(), F.col("lines"))).alias("lost"),
        F.max(F.when(column_name.isNotNull(), F.col("lines"))).alias("loaded"),
        F.flatten(F.collect_list("measures")).alias("measures"),
    )

    line_count = F.col("lost") + F.col("loaded")
    loss_rate = F.try_divide("lost", line_count)
    null_column_name = F.lit(None).cast("string")
    file_measures = F.array(
        _measure_struct(
            "log_lines", F.log1p(line_count), 1 / (line_count + 1), null_column_name
        ),
        _measure_struct(
            "lost_share",
            loss_rate,
            _variance_of_mean(loss_rate * (1 - loss_rate), line_count),
            null_column_name,
        ),
    )
    all_measures = F.concat(file_measures, F.coalesce("measures", F.array()))
    return (
        archive.table_files()
        .join(file_stats_df, "file_id", "left")
        .fillna(0, ["lost", "loaded"])
        .select("file_id", "source", "table_name", "landed_at", F.inline(all_measures))
        .filter(F.isnotnull("value"))
    )


def learn_baselines(measures: DataFrame) -> DataFrame:
    """Compute each measure's ``usual`` value and ``spread``, per table and per table and source.

    These are based on the median and interquartile range, so they are robust to a few bad files in
    the history. ``source`` is null in table-level rows.
    """
    quartiles = F.col("quartiles")
    return (
        measures.groupingSets(
            [[*MEASURE_KEYS, "source"], MEASURE_KEYS], *MEASURE_KEYS, "source"
        )
        .agg(
            F.count("*").alias("files"),
            F.percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .filter(F.isnull("source") | (F.col("files") >= MIN_FILES_PER_SOURCE))
        .select(
            *MEASURE_KEYS,
            "source",
            quartiles[1].alias("usual"),
            ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
        )
    )


def rank_files_by_anomaly_score(measures: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per file with its most anomalous measure, ordered by descending score.

    ``score`` is that measure's distance from its baseline in standard deviations, and is comparable
    across tables; ``table_rank`` ranks the files within a table. The score is null for files whose
    table has no baseline.
    """
    baseline = F.struct("usual", "spread")
    source_baselines_df = baselines.filter(F.isnotnull("source")).select(
        *MEASURE_KEYS, "source", baseline.alias("own")
    )
    table_baselines_df = baselines.filter(F.isnull("source")).select(
        *MEASURE_KEYS, baseline.alias("shared")
    )
    joined_df = measures.join(
        source_baselines_df, [*MEASURE_KEYS, "source"], "left"
    ).join(table_baselines_df, MEASURE_KEYS, "left")

    median, spread = (
        F.coalesce("own", "shared")[field] for field in ("usual", "spread")
    )
    score = F.abs(F.col("value") - median) / F.sqrt(spread * spread + F.col("noise"))
    scored_measure = F.struct(
        score.alias("score"), "measure", "value", median.alias("usual_value")
    )
    sort_order = [F.desc("score"), "file_id"]
    table_window = Window.partitionBy("table_name").orderBy(*sort_order)
    return (
        joined_df.groupBy("file_id", "source", "table_name")
        .agg(F.max(F.when(median.isNotNull(), scored_measure)).alias("finding"))
        .select("file_id", "source", "table_name", "finding.*")
        .withColumn("table_rank", F.row_number().over(table_window))
        .orderBy(*sort_order)
    )
