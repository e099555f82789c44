"""Run one corpus operator over a data folder: ``python -m tiffinhouse.llm QUERY DATA_DIR OUTPUT_DIR``."""

import argparse
from collections.abc import Sequence

from tiffinhouse.llm import queries
from tiffinhouse.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repetition_report,
    queries.licence_scan,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.token_digests,
    queries.shard_manifest,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tiffinhouse.llm", description="Run one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
