"""Run a corpus query on a data folder and store its result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from turnfold.llm import queries

QUERIES = (
    queries.quality_rules,
    queries.perplexity_quality,
    queries.target_likeness,
    queries.simhash_dedup,
    queries.decontamination,
    queries.secret_scan,
    queries.license_scan,
    queries.piece_round_trip,
    queries.warc_round_trip,
)


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="turnfold.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("turnfold.llm")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
