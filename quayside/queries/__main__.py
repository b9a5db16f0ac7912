"""Run a predefined job on a data folder, and show its result or save it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.queries.index import JOBS
from quayside.sources import scratch


def main(argv: Sequence[str] | None = None) -> None:
    job_summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m quayside.queries",
        description=__doc__,
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        allow_abbrev=False,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the data folder")
    parser.add_argument(
        "--output", help="where a job that writes keeps its tables or its model"
    )
    parser.add_argument(
        "--result", help="a new folder for the result; default: show its start"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    writes_output = "output" in inspect.signature(job).parameters
    if args.output and not writes_output:
        parser.error(f"{args.job} writes nothing, so it takes no --output")
    if writes_output and not args.output:
        parser.error(f"{args.job} needs an --output to keep what it writes")
    spark = SparkSession.builder.appName(f"quayside {args.job}").getOrCreate()
    with scratch.cleaned_up():
        result_df = job(
            spark, args.data, **({"output": args.output} if writes_output else {})
        )
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
