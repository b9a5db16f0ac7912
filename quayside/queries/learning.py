"""Jobs that train on historical deliveries and score new ones."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import misfiling
from quayside.operators.line_classifier import (
    get_labelled_lines,
    predict_tables,
    train_line_classifier,
)
from quayside.operators.unusual_files import (
    learn_baselines,
    compute_file_measures,
    rank_files_by_anomaly_score,
)
from quayside.sources.archive import LandingArchive, landed_before
from quayside.sources.scratch import ScratchTable, next_run_folder
from quayside.sources.tables import read_parquet

TRAINING_CUTOFF = datetime.datetime(2025, 3, 11)


def learn_line_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each new line's table from its text alone, to detect misfiled deliveries.

    The model is saved to ``<output>/run-<number>`` and can be loaded with ``PipelineModel.load``.
    """
    archive = LandingArchive.open(spark, data_dir)
    model = train_line_classifier(get_labelled_lines(archive.before(TRAINING_CUTOFF)))
    model.save(next_run_folder(spark, output, "line-classifier"))
    predictions = predict_tables(
        model, get_labelled_lines(archive.since(TRAINING_CUTOFF))
    )
    return predictions.select("file_id", "line_no", "table_name", "predicted_table")


def misfiled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data files, historical or new, whose lines resemble those of another table."""
    return misfiling.find_misfiled_files(
        get_labelled_lines(LandingArchive.open(spark, data_dir))
    )


def learn_unusual_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank new data files by anomaly score against their table's historical deliveries.

    The learned baselines are saved to ``<output>/run-<number>`` as a Parquet table.
    """
    measures = ScratchTable(
        compute_file_measures(LandingArchive.open(spark, data_dir)), "measures"
    ).rows
    is_training = landed_before(TRAINING_CUTOFF)
    baselines = learn_baselines(measures.filter(is_training))
    run_folder = next_run_folder(spark, output, "delivery-norms")
    baselines.write.parquet(run_folder)
    return rank_files_by_anomaly_score(
        measures.filter(~is_training), read_parquet(spark, baselines.schema, run_folder)
    )
