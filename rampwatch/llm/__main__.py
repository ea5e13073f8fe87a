"""Run one text job: ``python -m rampwatch.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from rampwatch.llm import queries
from rampwatch.session import build_session
from rampwatch.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` (default: the process arguments), write its result and show the first rows."""
    jobs = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(
        prog="rampwatch.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and any other table that the job reads",
    )
    parser.add_argument("output_dir", help="folder to write <job>.parquet to")
    options = parser.parse_args(argv)
    spark = build_session()
    OutputFolder(spark, options.output_dir).write_table(
        options.job, jobs[options.job](spark, options.data_dir)
    ).show()


if __name__ == "__main__":
    main()
