"""Run one corpus job from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from reelwise.llm import queries
from reelwise.session import build_session

JOBS = (
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.quality_scores,
    queries.language_model_scores,
    queries.bm25_search,
    queries.source_mixing,
    queries.balanced_shards,
    queries.sequence_packing,
    queries.training_order,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="new folder for the result and any files"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = build_session(f"reelwise {args.job.__name__}")
    writes_files = "out_dir" in inspect.signature(args.job).parameters
    job_kwargs = {"out_dir": f"{args.out}/files"} if writes_files else {}
    args.job(spark, args.data, **job_kwargs).write.parquet(f"{args.out}/result")


if __name__ == "__main__":
    main()
