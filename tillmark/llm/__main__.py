"""Run one corpus query and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillmark.llm import queries
from tillmark.session import build_session

QUERIES = (
    queries.page_texts,
    queries.languages,
    queries.quality_outliers,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_classes,
    queries.repeated_substrings,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m tillmark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus", help="folder with the tables documents, labels and pages"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
