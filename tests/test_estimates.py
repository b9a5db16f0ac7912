"""Tests that compare estimates with exact SQL results, on data large enough to fill the sketches.

The large dataset is synthetic, including its malformed lines.
"""

import bisect
import collections
import itertools
import math
import random

import pytest

from quayside.queries import deliveries, profiling, sql
from tests.support import assert_rows_equal, connect_duckdb, settings, write_archive


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    rng = random.Random(5)
    layout = "I_UNIQ_KPI\nAMOUNT|double"
    keys = [*range(45_000), *[-1] * 13_100, *[-2] * 600, *[-3] * 299, *range(1_001)]
    rng.shuffle(keys)
    files = {
        "a/T/t.meta": layout,
        "a/T/1.csv": [f"{key};{rng.lognormvariate(0, 3)}" for key in keys]
        + ["torn"] * 5_000,
        "a/U/u.meta": layout,
        "a/U/1.csv": [f"{key};" for key in range(30_000, 70_000)],
    }
    return write_archive(tmp_path_factory.mktemp("large"), files)


@pytest.fixture(params=["sample_dir", "awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {sql.LANDING_CTES} {query}").fetchall()


def count_identifier_values(data_dir):
    rows = query_exact_results(
        data_dir,
        f"""SELECT table_name, column_name, list(as_long) FILTER (as_long IS NOT NULL)
        FROM read_fields r LEFT JOIN cells USING (table_name, column_name)
        WHERE r.field_name IN {sql.FORCED_LONG_COLUMNS} GROUP BY ALL""",
    )
    return {
        (table, column): collections.Counter(values) for table, column, values in rows
    }


def test_cardinality_is_within_five_percent(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT table_name, column_name, count(*) FILTER (NOT is_null),
            count(DISTINCT (as_string, as_long, as_double, as_date)) FILTER (NOT is_null)
        FROM read_fields LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL""",
    )
    actual = sorted(profiling.approx_column_cardinality(spark, data_dir).collect())
    for row, (*column_info, distinct_count) in zip(
        actual, sorted(exact_rows), strict=True
    ):
        assert list(row[:3]) == column_info
        assert abs(row.distinct_estimate - distinct_count) <= 0.05 * distinct_count


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT source, table_name, column_name, list(as_double ORDER BY as_double)
        FROM cells WHERE isfinite(as_double) GROUP BY ALL""",
    )
    actual = sorted(profiling.approx_numeric_quantiles(spark, data_dir).collect())
    expected = itertools.product(sorted(exact_rows), (1, 25, 50, 75, 99))
    for row, ((*column_key, values), percentile) in zip(actual, expected, strict=True):
        assert list(row[:5]) == [*column_key, percentile, len(values)]
        min_rank = bisect.bisect_left(values, row.quantile_value) + 1
        max_rank = bisect.bisect_right(values, row.quantile_value)
        tolerance = 0.001 * len(values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    exact_counts = count_identifier_values(data_dir)
    actual = {
        tuple(row[:3]): row
        for row in profiling.approx_hot_keys(spark, data_dir).collect()
    }
    for column_key, counts in exact_counts.items():
        total = counts.total()
        assert all(
            (*column_key, key) in actual
            for key, n in counts.items()
            if n * 100 >= total
        )
    for (*column_key, key), row in actual.items():
        counts = exact_counts[tuple(column_key)]
        assert row.key_rows == counts.total() <= 200 * counts[key]
        assert abs(row.row_estimate - counts[key]) <= 0.005 * row.key_rows


def test_key_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    exact_counts = count_identifier_values(data_dir)
    pairs = sorted(
        (column, left, right)
        for (left, column), (right, right_column) in itertools.combinations(
            sorted(exact_counts), 2
        )
        if column == right_column
    )
    actual = sorted(profiling.approx_key_overlap(spark, data_dir).collect())
    assert [tuple(row[:3]) for row in actual] == pairs
    for column, left, right, union_size, intersection_size in actual:
        left_keys = exact_counts[left, column].keys()
        right_keys = exact_counts[right, column].keys()
        assert 0 <= intersection_size <= union_size
        assert abs(union_size - len(left_keys | right_keys)) <= 0.05 * len(
            left_keys | right_keys
        )
        assert abs(intersection_size - len(left_keys & right_keys)) <= 0.05 * len(
            left_keys | right_keys
        )


def test_sampled_error_rate_is_within_tolerance_and_deterministic(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT table_name, count(*), avg(CAST(NOT is_well_formed AS INT))
        FROM read_lines GROUP BY ALL""",
    )
    actual = sorted(deliveries.sampled_error_rate(spark, data_dir).collect())
    for (*table_info, sample_size, estimate), (name, line_count, rate) in zip(
        actual, sorted(exact_rows), strict=True
    ):
        assert table_info == [name, line_count]
        assert abs(sample_size - line_count / 10) <= 1.5 * math.sqrt(line_count) + 3
        assert (
            abs(estimate - rate)
            <= 5 * math.sqrt(rate * (1 - rate) / sample_size) + 5 / sample_size
        )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert_rows_equal(deliveries.sampled_error_rate(spark, data_dir), actual)
