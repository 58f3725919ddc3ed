"""Run one corpus job over a folder of landed tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm.jobs import JOBS
from quotemill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and write or preview its result, creating a Spark session if none is provided."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="quotemill.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--tables", required=True, help="folder of the landed tables")
    parser.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    options = parser.parse_args(argv)

    result_df = jobs[options.job](
        spark or build_session(f"quotemill {options.job}"), options.tables
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
