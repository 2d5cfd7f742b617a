"""Run one corpus operator on the tables in a folder: ``python -m tillwright.llm --help``."""

import argparse
from collections.abc import Sequence

from tillwright.llm import queries
from tillwright.session import build_session

_QUERIES = (
    queries.languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.repeated_windows,
    queries.repeated_bytes,
    queries.benchmark_contamination,
    queries.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected query's result as Parquet. The output path must not already exist."""
    parser = argparse.ArgumentParser(
        prog="tillwright.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("tillwright corpus"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
