"""Load the tables of a landing folder into dated Parquet snapshots and report the lines lost."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import IngestHalted
from quayside.functions.delimited import DEFAULT_DELIMITER, check_delimiter
from quayside.layout import Separators
from quayside.plans.config import DEFAULT_PARALLEL_TABLES, IngestConfig
from quayside.plans.gate import ingest_gated
from quayside.plans.ingest import ingest_all

log = logging.getLogger("quayside")


def separator(text: str) -> str:
    return text.replace(r"\t", "\t").replace(r"\r", "\r").replace(r"\n", "\n")


def delimiter(text: str) -> str:
    return check_delimiter(separator(text))


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with an error on unknown or abbreviated options."""
    parser = argparse.ArgumentParser(
        prog="quayside", description=__doc__, allow_abbrev=False
    )
    add = parser.add_argument
    add(
        "--input",
        required=True,
        help="a source's landing folder, or '<landing>/*' for all",
    )
    add("--output", required=True, help="snapshots go to <output>/<table>/<run date>")
    add("--log", required=True, help="the report goes to <log>/<run date>/<source>")
    add(
        "--colSep",
        type=delimiter,
        default=DEFAULT_DELIMITER,
        help=r"default ';'; '\t' is a tab",
    )
    add("--filter", help="R3 keeps only the lines whose LINE_TYPE is exactly X")
    add("--tables", help="names and patterns separated by commas; default all tables")
    add(
        "--run-date", type=datetime.date.fromisoformat, help="yyyy-mm-dd; default today"
    )
    add(
        "--max-error-rate",
        type=Fraction,
        help="publish only tables that lose at most this share",
    )
    add(
        "--parallel-tables",
        type=int,
        default=DEFAULT_PARALLEL_TABLES,
        help="default %(default)s",
    )
    add("--log-failures", action="store_true", help="log each value that becomes null")
    add(
        "--sidecar-line-sep",
        type=separator,
        default=Separators.line,
        help=r"default '\n'",
    )
    add(
        "--sidecar-token-sep",
        type=separator,
        default=Separators.token,
        help="default '|'",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the ingestion with the given options and return the audit DataFrame."""
    config = IngestConfig(
        input_root=options.input,
        output_root=options.output,
        log_root=options.log,
        delimiter=options.colSep,
        record_filter=options.filter,
        tables=options.tables,
        run_date=options.run_date or datetime.date.today(),
        parallel_tables=options.parallel_tables,
        separators=Separators(options.sidecar_line_sep, options.sidecar_token_sep),
        log_failures=options.log_failures,
    )
    if options.max_error_rate is None:
        return ingest_all(spark, config)
    return ingest_gated(spark, config, options.max_error_rate)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 if ingestion halted at a table."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("quayside").getOrCreate()
    try:
        audit_df = run(spark, options)
    except IngestHalted as exc:
        log.error("%s", exc)
        for table, outcome in exc.outcomes.items():
            log.error("%s: %s", table, outcome)
        return 1
    audit_df.show(audit_df.count(), truncate=False)
    return 0
