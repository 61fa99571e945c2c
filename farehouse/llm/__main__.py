"""Command-line interface: ``python -m farehouse.llm QUERY --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from farehouse.llm import queries
from farehouse.session import get_session

_QUERIES = (
    queries.training_conversations,
    queries.packed_documents,
    queries.near_duplicate_components,
    queries.pseudo_likelihoods,
    queries.pseudonymized_documents,
    queries.benchmark_leaks,
    queries.similar_embeddings,
    queries.repeated_substrings,
    queries.deduplicated_lines,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="farehouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=_get_help_summary(query.__doc__)
        )
        subparser.add_argument(
            "--data", required=True, help="a folder with the corpus tables"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data).write.parquet(args.out)


def _get_help_summary(docstring: str) -> str:
    return docstring.splitlines()[0].replace("%", "%%")


if __name__ == "__main__":
    main()
