"""Tests for recovering and realigning malformed lines. All corrupt data here is synthetic."""

import cProfile
import math
import pstats
import random
from collections import defaultdict
from types import SimpleNamespace

import pytest

from quayside import LandingArchive
from quayside.operators import recovery
from quayside.operators.cuts import CutRule, find_cuts
from quayside.operators.realignment import _propose_repair, realign_malformed_lines
from quayside.operators.recovery import recover_broken_records
from quayside.operators.shapes import UNSEEN_COST, ColumnShapes, learn_column_shapes
from quayside.queries.repair import quarantine_malformed_lines
from tests import rules
from tests.support import assert_rows_equal, settings, write_archive


def reference_recover_records(lines, width):
    for start, line in enumerate(lines):
        end_candidates = (
            i for i in range(start + 1, len(lines)) if lines[i].count('"') % 2
        )
        end = next(end_candidates, None)
        if end is None or not rules.parse_line(line)[1]:
            continue
        span = lines[start : end + 1]
        joined = "\n".join(span)
        if rules.is_well_formed(joined, width):
            if not any(rules.is_well_formed(fragment, width) for fragment in span):
                yield start + 1, end + 1, joined


@pytest.mark.parametrize(
    ("line_step", "block_lines"),
    [(1, recovery.BLOCK_LINES), (1_000, recovery.BLOCK_LINES), (1, 2)],
)
def test_recovery_matches_brute_force_reference(
    spark, tmp_path, monkeypatch, line_step, block_lines
):
    monkeypatch.setattr(recovery, "BLOCK_LINES", block_lines)
    rng = random.Random(3)
    random_lines = [
        "".join(rng.choices('a;""', k=rng.randrange(7))) for _ in range(6_000)
    ]
    long_record = ['1;"a', *["", "b;c", 'say ""d""'] * 50, 'e";2;3']
    shared_end = ['"a', *['b"c;"d'] * 8, 'e"']
    contents = [
        random_lines,
        long_record,
        shared_end,
        ['1;"never closed'],
        ['in another file";2;3'],
    ]
    files = {f"a/T/{i}.csv": lines for i, lines in enumerate(contents)}
    files["a/T/t.meta"] = "A|string\nB|string\nC|string\nD|string"
    archive = LandingArchive.open(
        spark, write_archive(tmp_path, files, line_step=line_step)
    )

    expected = [
        (file_id, "T", first_line * line_step, last_line * line_step, text)
        for file_id, lines in enumerate(contents, start=1)
        for first_line, last_line, text in reference_recover_records(lines, 4)
    ]
    assert {row[0] for row in expected} == {1, 2, 3}
    assert_rows_equal(recover_broken_records(archive), expected)


PAYMENTS = "TYPE|string\nID|long\nDAY|date|YYYY-MM-DD\nAMOUNT|double\nCODE|string\nTEXT|string\nN|long"


def random_payment(rng):
    words = ("".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(3))
    return [
        rng.choice("XY"),
        str(rng.randrange(4 * 10**9, 5 * 10**9)),
        f"2025-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
        f"{rng.randrange(-999, 999)},{rng.randrange(100):02}",
        rng.choice(["EUR", "USD"]),
        " ".join(words),
        str(rng.randrange(1, 10)),
    ]


def doubled_delimiter(rng, fields):
    index = rng.randrange(len(fields) + 1)
    return [*fields[:index], "", *fields[index:]], fields


def unquoted_delimiter(rng, fields):
    fields[5] = fields[5].replace(" ", "; ", rng.choice([1, 2]))
    return fields, fields


def delimiter_inside_a_value(rng, fields):
    index = rng.choice([1, 2, 4])
    offset = rng.randrange(1, len(fields[index]))
    return [
        *fields[:index],
        fields[index][:offset],
        fields[index][offset:],
        *fields[index + 1 :],
    ], fields


def lost_delimiter(rng, fields):
    index = rng.randrange(len(fields) - 1)
    return [
        *fields[:index],
        fields[index] + fields[index + 1],
        *fields[index + 2 :],
    ], fields


def lost_field(rng, fields):
    index = rng.randrange(len(fields))
    return [*fields[:index], *fields[index + 1 :]], [
        *fields[:index],
        "",
        *fields[index + 1 :],
    ]


def test_realignment_restores_unseen_records(spark, tmp_path):
    rng = random.Random(4)
    corruptions = (
        doubled_delimiter,
        unquoted_delimiter,
        delimiter_inside_a_value,
        lost_delimiter,
        lost_field,
    )
    cases = [
        (corrupt, *corrupt(rng, random_payment(rng)))
        for corrupt in corruptions
        for _ in range(100)
    ]
    files = {
        "a/T/t.meta": PAYMENTS,
        "a/T/damaged.csv": [";".join(corrupted) for _, corrupted, _ in cases],
        "a/T/sound.csv": [";".join(random_payment(rng)) for _ in range(3_000)]
        + ["", "X;torn"],
    }
    repairs_df = realign_malformed_lines(
        LandingArchive.open(spark, write_archive(tmp_path, files))
    )
    repaired_rows = [row for row in repairs_df.collect() if not row.reason]
    repaired_fields = {
        row.line_no: rules.parse_line(row.repaired_line)[0] for row in repaired_rows
    }

    assert len(repaired_fields) == len(cases)
    restored_counts = dict.fromkeys((corrupt.__name__ for corrupt in corruptions), 0)
    for line_no, (corrupt, _, original) in enumerate(cases, start=1):
        restored_counts[corrupt.__name__] += repaired_fields[line_no] == original
    assert min(restored_counts.values()) >= 95, restored_counts


def test_every_malformed_line_gets_valid_repair_or_failure_reason(spark, awkward_dir):
    archive = LandingArchive.open(spark, awkward_dir)
    repairs = realign_malformed_lines(archive).collect()
    quarantined_df = quarantine_malformed_lines(spark, awkward_dir)
    assert_rows_equal(
        quarantined_df.select("file_id", "line_no"), [row[:2] for row in repairs]
    )
    assert repairs and all(
        (row.reason is None) != (row.repaired_line is None) for row in repairs
    )
    assert all(
        (row.reason == "open_quote") == rules.parse_line(row.line_text)[1]
        for row in repairs
    )
    for row in (row for row in repairs if not row.reason):
        assert rules.is_well_formed(
            row.repaired_line, archive.layout(row.table_name).width
        )
        assert 0 < row.confidence <= 1


def test_realignment_drops_extra_field_and_skips_unclosed_quotes(spark, tmp_path):
    rng = random.Random(5)
    originals = [random_payment(rng) for _ in range(100)]
    files = {
        "a/T/t.meta": PAYMENTS,
        "a/T/damaged.csv": [
            ";".join([*fields, rng.choice(["", "7"])]) for fields in originals
        ],
        "a/T/broken.csv": [";".join([*random_payment(rng)[:5], '"goes on'])],
        "a/T/sound.csv": [";".join(random_payment(rng)) for _ in range(1_000)],
    }
    repairs_df = realign_malformed_lines(
        LandingArchive.open(spark, write_archive(tmp_path, files))
    )
    expected = [(";".join(fields), None) for fields in originals] + [
        (None, "open_quote")
    ]
    assert_rows_equal(repairs_df.select("repaired_line", "reason"), expected)


def test_realignment_handles_missing_delimiters_long_values_and_truncated_lines(
    spark, tmp_path
):
    padded_id = "1001".zfill(40)
    files = {
        "a/T/t.meta": "ID|long\nDAY|date|YYYY-MM-DD\nAMOUNT|double\nCODE|string",
        "a/T/sound.csv": [
            f"{1000 + i};2025-01-{i:02};{i},25;EUR" for i in range(10, 29)
        ],
        "a/T/damaged.csv": [
            "10012025-01-02;12,50EUR",
            f"{padded_id}2025-01-02;12,50;EUR",
            "1001|2025-01-03|12,50|EUR",
            "1001;2025-0",
            "a line;of some;other table",
        ],
        "a/U/u.meta": "FIRST|string\nSECOND|string",
        "a/U/1.csv": [f"{'a' * 200};{'b' * 200}"] * 5 + ["c" * 400],
    }
    repairs_df = realign_malformed_lines(
        LandingArchive.open(spark, write_archive(tmp_path, files))
    )
    assert_rows_equal(
        repairs_df.select("repaired_line", "repair", "failed_values", "reason"),
        [
            ("1001;2025-01-02;12,50;EUR", "inserted_delimiter", 0, None),
            (f"{padded_id};2025-01-02;12,50;EUR", "inserted_delimiter", 0, None),
            ("1001;2025-01-03;12,50;EUR", "other_delimiter", 0, None),
            (None, None, None, "torn"),
            (None, None, None, "no_fit"),
            (f"{'c' * 200};{'c' * 200}", "inserted_delimiter", 0, None),
        ],
    )


def test_shape_model_assigns_low_cost_to_observed_values(spark, tmp_path):
    values = ["", "Zé", "é9", "-", "😀", "_x_", "\xa0", " padded ", "y" * 33, "y" * 300]
    files = {
        "a/T/t.meta": "N|long\nS|string",
        "a/T/1.csv": [f"-007;{value}" for value in values],
    }
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    long_model, string_model = (
        ColumnShapes(*column) for column in learn_column_shapes(archive).first().columns
    )
    assert (
        long_model.cost("7") == 0
        and long_model.cost("x") > long_model.cost("77") == UNSEEN_COST
    )
    assert all(string_model.cost(value) < 3 for value in values)


def test_realignment_falls_back_to_column_types_without_well_formed_lines(
    spark, tmp_path
):
    files = {
        "a/T/t.meta": "N|long\nTEXT|string\nDAY|date|YYYY-MM-DD",
        "a/T/1.csv": ["1;a;b;2025-01-01"],
        "a/U/u.meta": "TEXT|string",
        "a/U/1.csv": [";"],
    }
    repairs_df = realign_malformed_lines(
        LandingArchive.open(spark, write_archive(tmp_path, files))
    )
    assert_rows_equal(
        repairs_df.select("repaired_line"), [('1;"a;b";2025-01-01',), ('""',)]
    )


def test_partition_count_scales_with_malformed_lines_without_changing_repairs(
    spark, tmp_path
):
    rng = random.Random(6)
    parallelism = spark.sparkContext.defaultParallelism
    malformed_lines = [
        ";".join(lost_delimiter(rng, random_payment(rng))[0])
        for _ in range(200 * parallelism)
    ]
    files = {
        "a/T/t.meta": PAYMENTS,
        "a/T/damaged.csv": malformed_lines,
        "a/T/sound.csv": [";".join(random_payment(rng)) for _ in range(500)],
        "a/U/u.meta": "TEXT|string",
        "a/U/1.csv": ["a;b"],
    }
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    expected = realign_malformed_lines(archive).collect()
    work_per_task = sum(map(len, malformed_lines[:50])) * archive.layout("T").width
    with settings(spark, {"spark.quayside.realignmentTaskWork": str(work_per_task)}):
        partitions = realign_malformed_lines(archive).rdd.glom().collect()
    assert max(map(len, partitions)) < 100
    assert sorted(row for partition in partitions for row in partition) == sorted(
        expected
    )
    assert len(expected) == len(malformed_lines) + 1


@pytest.mark.parametrize("sidecar", ["N|long\nS|string", "# no fields"])
@pytest.mark.parametrize("file_name", ["1.csv", "1.tmp"])
def test_realignment_returns_no_rows_without_malformed_lines(
    spark, tmp_path, sidecar, file_name
):
    files = {"a/T/t.meta": sidecar, f"a/T/{file_name}": ["1;a", ""]}
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    assert realign_malformed_lines(archive).collect() == []


def make_shape_model(conversion, patterns, length_buckets):
    shapes = [
        {
            "shape": f"{bucket}{pattern}",
            "count": 100 * weight,
            "shortest": min_length,
            "longest": max_length,
        }
        for weight, pattern in enumerate(patterns, start=1)
        for bucket, min_length, max_length in length_buckets
    ]
    return ColumnShapes(conversion, shapes)


def test_field_splitting_scales_linearly_with_length():
    string_model = make_shape_model(
        "string", [" aa"], [(-n, 2 ** (n - 1), 2**n - 1) for n in range(7, 13)]
    )

    def count_calls(length):
        line = {"is_open": False, "fields": ["x" * length], "resplit": []}
        with cProfile.Profile() as profile:
            proposal = _propose_repair(line, [string_model] * 3, ";")
        assert proposal
        return pstats.Stats(profile).total_calls

    assert count_calls(1_600) < 6 * count_calls(400)


@pytest.mark.parametrize("conversion", ["string", "long", "double", "date"])
@pytest.mark.parametrize(
    "only_usual, limit", [(False, math.inf), (True, math.inf), (False, 13.0)]
)
def test_find_cuts_matches_brute_force_on_long_field(conversion, only_usual, limit):
    rng = random.Random(7)
    fragments = [
        "é😀 word",
        " " * 35,
        "0" * 35,
        "1" * 40,
        "2025-01-02",
        "0x" + "1f" * 17,
        "p3",
        "Z.",
    ]
    field = "".join(rng.sample(fragments * 3, len(fragments) * 3))
    patterns = [" aa", " a9", " 19", " 2a", "!a9", "!1."]
    model = make_shape_model(
        conversion, patterns, [(3, 3, 3), (32, 32, 32), (-6, 35, 50), (-8, 128, 255)]
    )
    rule = CutRule(2.0, model.usual_cost if only_usual else math.inf, limit)
    starts = [
        SimpleNamespace(
            offset=offset, cost=float(rng.randrange(5)), odds=1 + rng.random()
        )
        for offset in sorted(rng.sample(range(len(field)), 250))
    ]

    def find_cuts_brute_force():
        for start in starts:
            for cut in range(start.offset + 1, len(field)):
                value_cost = model.cost(field[start.offset : cut])
                if (
                    value_cost <= rule.ceiling
                    and (cost := start.cost + (2.0 + value_cost)) < limit
                ):
                    yield start, cut, cost, start.odds

    def aggregate_by_cut(candidates):
        best, total = {}, defaultdict(float)
        for start, cut, cost, odds in candidates:
            if cut not in best or cost < best[cut][0]:
                best[cut] = cost, start.offset
            total[cut] += odds * math.exp(-cost)
        return best, total

    best, total = aggregate_by_cut(find_cuts(field, starts, model, rule))
    expected_best, expected_total = aggregate_by_cut(find_cuts_brute_force())
    assert best and best == expected_best
    assert total == pytest.approx(expected_total, rel=1e-12, abs=0)
