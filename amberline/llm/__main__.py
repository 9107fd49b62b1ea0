"""Run one text job from the command line and publish its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from amberline.llm import jobs
from amberline.session import build_session
from amberline.sources.store import Store

JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.secret_spans,
    jobs.token_digests,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "amberline.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--output-dir", required=True)
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    store = Store(spark or build_session(), options.output_dir)
    store.publish(options.job.__name__, options.job(store.spark, options.data_dir))
    print(*store.paths(options.job.__name__))


if __name__ == "__main__":
    main()
