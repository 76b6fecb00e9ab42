"""Run one corpus operator on a Parquet table: ``python -m shelfscout.llm OPERATOR IN OUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfscout.llm.chat_template import format_chats
from shelfscout.llm.decontamination import find_contamination
from shelfscout.llm.mixing import mix_decisions
from shelfscout.llm.near_duplicates import near_duplicate_classes
from shelfscout.llm.personal_data import find_personal_data
from shelfscout.llm.quality import judge_quality
from shelfscout.llm.queries import NUM_SHARDS
from shelfscout.llm.sharding import write_shards
from shelfscout.llm.suffix_arrays import remove_repeated_bytes
from shelfscout.llm.suffix_trees import remove_repeated_passages
from shelfscout.llm.url_lists import judge_captures
from shelfscout.session import get_session

# Maps each command to its operator and input tables.
OPERATORS = {
    "contamination": (find_contamination, "documents", "benchmark"),
    "quality": (judge_quality, "documents"),
    "repeated-bytes": (remove_repeated_bytes, "documents"),
    "repeated-passages": (remove_repeated_passages, "documents"),
    "near-duplicates": (near_duplicate_classes, "documents"),
    "personal-data": (find_personal_data, "documents"),
    "mix": (mix_decisions, "documents"),
    "urls": (judge_captures, "captures", "entries"),
    "chats": (format_chats, "records"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. The output directory must not already exist."""
    parser = ArgumentParser(
        "python -m shelfscout.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (operator, *tables) in OPERATORS.items():
        subparser = subparsers.add_parser(name, description=operator.__doc__)
        for table in (*tables, "out"):
            subparser.add_argument(table)
    subparser = subparsers.add_parser("shards", description=write_shards.__doc__)
    subparser.add_argument("documents")
    subparser.add_argument("out")
    subparser.add_argument("--count", type=int, default=NUM_SHARDS)
    subparser.add_argument("--seed", type=int, default=0)
    args = parser.parse_args(argv)

    spark = spark or get_session()
    if args.command == "shards":
        write_shards(
            spark.read.parquet(args.documents), args.out, args.count, args.seed
        )
    else:
        operator, *tables = OPERATORS[args.command]
        inputs = (spark.read.parquet(getattr(args, table)) for table in tables)
        operator(*inputs).write.parquet(args.out)


if __name__ == "__main__":
    main()
