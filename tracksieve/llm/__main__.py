"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse

from tracksieve.llm import queries
from tracksieve.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.secret_spans,
        queries.warc_round_trip,
        queries.personal_data_spans,
        queries.near_duplicate_groups,
        queries.toxicity_scores,
        queries.bpe_round_trip,
        queries.benchmark_quotes,
        queries.license_matches,
        queries.rule_verdicts,
        queries.perplexity_verdicts,
    )
}


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("python -m tracksieve.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with build_session() as spark:
        QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
