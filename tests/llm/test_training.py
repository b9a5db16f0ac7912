import zlib

import numpy as np
import pytest

from quayside.llm.training import (
    Calibration,
    SampleLimits,
    is_in_fold,
    sample_by_column,
    sigmoid,
)
from tests.llm.support import table


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = np.column_stack([rng.normal(5, 0.1, 50_000), np.ones(50_000)])
    true_probs = sigmoid(20 * scores[:, 0] - 101)
    calibration = Calibration.fit(scores, rng.random(len(true_probs)) < true_probs)
    assert abs(calibration.probability(scores) - true_probs).max() < 0.02


def test_sample_respects_limits_and_weights_sum_to_row_counts(spark):
    rows = [(f"text {i}", "many") for i in range(3000)] + [("same", "copies")] * 9
    rows += [(f"{i:0300}", "long") for i in range(20)] + [
        ("unlabelled", None),
        (None, "copies"),
    ]
    docs_df = table(spark, rows, "text string, kind string")
    sample = sample_by_column(
        docs_df, "kind", SampleLimits(texts=50, bytes=1000)
    ).toPandas()
    counts, weights = (
        sample.groupby("label").weight.agg(func).to_dict() for func in ("size", "sum")
    )
    assert (counts["copies"], counts["long"]) == (1, 3) and 30 < counts["many"] <= 50
    assert weights == pytest.approx({"copies": 10, "long": 20, "many": 3000})


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, *range(-10, 10)]
    in_fold_rows = (
        table(spark, zip(ids), "doc_id long").select(is_in_fold(3, 1)).collect()
    )
    expected = [i is not None and zlib.crc32(str(i).encode()) % 3 == 1 for i in ids]
    assert [row[0] for row in in_fold_rows] == expected
