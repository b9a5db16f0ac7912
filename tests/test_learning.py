"""Test the ML-based data quality checks on held-out deliveries.

The payments, visits and faults in this file are synthetic.
"""

import collections
import datetime
import math
import random

import pytest
from pyspark.ml import PipelineModel

from quayside.operators.line_classifier import predict_tables
from quayside.queries import sql
from quayside.queries.learning import (
    TRAINING_CUTOFF,
    learn_line_table,
    learn_unusual_files,
    misfiled_files,
)
from quayside.sources.tables import create_small_df
from tests.support import assert_rows_equal, connect_duckdb, write_archive

NEW_LINES_SQL = f"""
WITH {sql.FILES_CTES}
SELECT file_id, line_no, table_name FROM landing_lines JOIN data_files USING (file_id)
WHERE landed_at >= TIMESTAMP '{TRAINING_CUTOFF}' AND {sql.trim("line_text")} <> ''
"""


def test_classifier_predicts_table_for_held_out_lines(spark, sample_dir):
    predictions = learn_line_table(spark, sample_dir).collect()
    with connect_duckdb(sample_dir) as connection:
        assert_rows_equal(
            (row[:3] for row in predictions), connection.sql(NEW_LINES_SQL).fetchall()
        )
    line_counts = collections.Counter(row.table_name for row in predictions)
    correct_counts = collections.Counter(
        row[2] for row in predictions if row[2] == row.predicted_table
    )
    assert correct_counts.total() >= 0.95 * line_counts.total()
    assert all(
        correct_counts[table] >= 0.8 * count
        for table, count in line_counts.items()
        if count >= 100
    )


def test_saved_model_predicts_table_for_misfiled_lines(spark, tmp_path):
    files = {
        "a/NO_LINES/1.csv": [""],
        "a/PAYMENTS/1.csv": [f"X;{9100000000 + i};{i},50;EUR" for i in range(50)],
        "a/VISITS/1.csv": [f"{8500000 + i};2025-03-01;page" for i in range(50)],
        "a/VISITS/misfiled.csv": ["X;0009100000777;3,20;EUR", " "],
        "a/UNSEEN/1.csv": ["8500999|2025-03-12|home"],
    }
    landing_times = dict.fromkeys(
        ["a/VISITS/misfiled.csv", "a/UNSEEN/1.csv"], TRAINING_CUTOFF
    )
    model_dir = str(tmp_path / "model")
    predictions_df = learn_line_table(
        spark, write_archive(tmp_path, files, landing_times), model_dir
    )
    assert_rows_equal(
        predictions_df, [(4, 1, "VISITS", "PAYMENTS"), (5, 1, "UNSEEN", "VISITS")]
    )

    unlabelled_df = create_small_df(
        spark, [("8500123;2025-04-01;cart",)], "line_text string"
    )
    classified_df = predict_tables(
        PipelineModel.load(f"{model_dir}/run-1"), unlabelled_df
    )
    assert classified_df.first().predicted_table == "VISITS"


def test_file_is_misfiled_only_if_most_lines_match_another_table(spark, tmp_path):
    payments = [f"X;{9100000000 + i};{i},50;EUR" for i in range(200)]
    visits = [f"{8500000 + i};2025-03-01;page" for i in range(200)]
    files = {
        "a/VISITS/misfiled.csv": [*payments[:3], visits[0], "", " "],
        "a/VISITS/half.csv": [payments[3], visits[1]],
        "a/VISITS/empty.csv": [],
        "a/VISITS/1.csv": visits[2:],
        "a/PAYMENTS/1.csv": [*payments[4:], '"', ";;;"],
    }
    misfiled_df = misfiled_files(spark, write_archive(tmp_path, files))
    assert_rows_equal(misfiled_df, [(1, "VISITS", "PAYMENTS", 3, 0.75)])


@pytest.mark.parametrize(("currency", "count"), [("CHF", 100), ("USD", 1_000)])
def test_misfiled_file_is_detected_without_label_leakage(
    spark, tmp_path, currency, count
):
    def make_payment_lines(code, lines):
        return [f"X;{9100000000 + i};{i},50;{code}" for i in range(lines)]

    files = {
        "a/VISITS/misfiled.csv": make_payment_lines(currency, count),
        "a/VISITS/1.csv": [f"{8500000 + i};2025-03-01;page" for i in range(1_000)],
        "a/PAYMENTS/1.csv": make_payment_lines("EUR", 500),
        "a/PAYMENTS/2.csv": make_payment_lines("EUR", 500),
    }
    misfiled_df = misfiled_files(spark, write_archive(tmp_path, files))
    assert_rows_equal(misfiled_df, [(1, "VISITS", "PAYMENTS", count, 1.0)])


def make_delivery_lines(
    rng, lines=400, amount="{:.2f}", day="2025-03-01", code="EUR", scale=1, extra=""
):
    count = lines + rng.randrange(lines // 5 + 1)
    amounts = (scale * rng.lognormvariate(3, 1) for _ in range(count))
    return [f"{day};{amount.format(value)};{code}{extra}" for value in amounts]


def test_injected_faults_rank_above_normal_files_with_expected_measure(spark, tmp_path):
    rng = random.Random(6)
    # Each synthetic fault is paired with the measure expected to detect it.
    faults = [
        ("log_lines", {"lines": 20}),
        ("log_lines", {"lines": 0}),
        ("lost_share", {"extra": ";"}),
        ("failed_share of day", {"day": "01/03/2025"}),
        ("blank_share of code", {"code": ""}),
        ("log_length of code", {"code": "EUROPEAN"}),
        ("log_amount of amount", {"scale": 100, "amount": "{:05.0f}"}),
    ]
    new_files = {
        f"a/T/fault{i}.csv": make_delivery_lines(rng, **fault)
        for i, (_, fault) in enumerate(faults)
    }
    new_files |= {
        f"{source}/T/normal{i}.csv": make_delivery_lines(rng)
        for source in "ab"
        for i in range(4)
    }
    new_files["a/NO_PAST/1.csv"] = ["1"]
    files = new_files | {f"a/T/past{i}.csv": make_delivery_lines(rng) for i in range(9)}
    files["a/T/past_fault.csv"] = make_delivery_lines(rng, code="")
    files["a/T/t.meta"] = "DAY|date|YYYY-MM-DD\nAMOUNT|double\nCODE|string"
    files["a/NO_PAST/n.meta"] = "N|long"
    landing_times = dict.fromkeys(
        new_files, TRAINING_CUTOFF + datetime.timedelta(days=1)
    )

    ranked = learn_unusual_files(
        spark, write_archive(tmp_path, files, landing_times)
    ).collect()
    assert len(ranked) == len(new_files)
    anomalous = ranked[: len(faults)]
    normal = ranked[len(faults) : -1]
    assert [row.measure for row in sorted(anomalous)] == [
        measure for measure, _ in faults
    ]
    assert min(row.score for row in anomalous) > 5 > max(row.score for row in normal)
    assert [row.table_rank for row in anomalous + normal] == list(
        range(1, len(new_files))
    )
    assert (ranked[-1].table_name, ranked[-1].score) == ("NO_PAST", None)


def test_anomaly_scores_are_finite_on_edge_cases(spark, awkward_dir):
    scores = [row.score for row in learn_unusual_files(spark, awkward_dir).collect()]
    assert scores and all(score is None or math.isfinite(score) for score in scores)
