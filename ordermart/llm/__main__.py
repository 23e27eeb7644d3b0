"""Run a corpus query and store its result."""

import argparse
from collections.abc import Sequence

from ordermart.llm import queries
from ordermart.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.toxicity,
        queries.url_filter,
        queries.license_scan,
        queries.exact_dedup,
        queries.jaccard_join,
        queries.top_k_search,
        queries.token_counts,
        queries.source_mix,
        queries.sequence_packing,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser("ordermart.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("location", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.location).write.parquet(args.output)


if __name__ == "__main__":
    main()
