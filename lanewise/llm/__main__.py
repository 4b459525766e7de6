"""Command-line interface: ``python -m lanewise.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from lanewise.llm import queries
from lanewise.session import build_session
from lanewise.sources.files import Location
from lanewise.sources.snapshots import store_as

JOBS = {
    job.__name__: job
    for job in (
        queries.page_articles,
        queries.rendered_chats,
        queries.repetition_verdicts,
        queries.quality_scores,
        queries.duplicate_classes,
        queries.benchmark_leaks,
        queries.secret_report,
        queries.personal_data_report,
        queries.token_ids,
        queries.shard_assignments,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet under that name in the output directory."""
    job_summaries = (
        f"  {name:22}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="lanewise.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="the job to run")
    parser.add_argument(
        "--data", default=".", help="folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    spark = build_session(f"lanewise {args.job}", args.master)
    store_as(JOBS[args.job](spark, args.data), Location(spark, args.output) / args.job)


if __name__ == "__main__":
    main()
