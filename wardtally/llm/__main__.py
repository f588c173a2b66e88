"""Run a corpus query: ``python -m wardtally.llm NAME DATASET OUTPUT``."""

import argparse
import inspect

from wardtally.llm import queries
from wardtally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.texts_without_repeated_lines,
        queries.repeated_passages,
        queries.near_copies,
        queries.near_vectors,
        queries.fingerprints,
        queries.source_mix,
        queries.token_round_trip,
        queries.balanced_shards,
    )
}


def main() -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        "python -m wardtally.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    parser.add_argument("dataset", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"wardtally {args.name}")
    QUERIES[args.name](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
