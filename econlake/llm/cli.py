"""Run one corpus operator on stored tables. Inputs are Parquet, and each output is written to a new directory."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from econlake.llm import (
    alignment,
    boilerplate,
    classifier,
    decontamination,
    dimension_scan,
    fixity,
    hard_negatives,
    html_text,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    warc,
)
from econlake.llm.minhash import MinHash
from econlake.llm.token_counts import TokenIndex
from econlake.session import build_session


def archive(
    spark: SparkSession, source: str, output: str, captured_at: datetime, **options
) -> None:
    """Write pages (url, html) to a WARC archive."""
    warc.write_archive(spark.read.parquet(source), output, captured_at, **options)


def audit(spark: SparkSession, source: str, output: str, replica: str) -> bool:
    """List the records that differ between a WARC archive and its replica; exit with status 1 if there are any."""
    fixity.audit(spark, source, replica).write.parquet(output)
    return spark.read.parquet(output).isEmpty()


def extract(spark: SparkSession, source: str, output: str) -> None:
    """Replace each page's html with its extracted main text."""
    html_text.extract_main_text(spark.read.parquet(source)).drop("html").write.parquet(
        output
    )


def drop_boilerplate(spark: SparkSession, source: str, output: str, **options) -> None:
    """Remove boilerplate lines repeated across a host's pages (url, text)."""
    boilerplate.drop_boilerplate(spark.read.parquet(source), **options).write.parquet(
        output
    )


def drop_junk(spark: SparkSession, source: str, output: str, **options) -> None:
    """Keep the documents that pass all quality rules."""
    quality_rules.filter_by_quality(
        spark.read.parquet(source), **options
    ).write.parquet(output)


def train(
    spark: SparkSession, source: str, output: str, labels: str, **options
) -> None:
    """Train a quality model on documents and their labels (doc_id, label)."""
    classifier.train(
        spark.read.parquet(source), spark.read.parquet(labels), **options
    ).save(spark, output)


def score(spark: SparkSession, source: str, output: str, model: str) -> None:
    """Score documents with a saved quality model."""
    classifier.QualityModel.load(spark, model).score(
        spark.read.parquet(source)
    ).write.parquet(output)


def deduplicate(spark: SparkSession, source: str, output: str, **options) -> None:
    """Keep the first document in each cluster of near-duplicates."""
    near_duplicates.deduplicate_documents(
        spark.read.parquet(source), MinHash(**options)
    ).write.parquet(output)


def decontaminate(
    spark: SparkSession, source: str, output: str, benchmark: str, **options
) -> None:
    """Remove documents that contain a benchmark item (item_id, text)."""
    clean_docs = decontamination.drop_contaminated(
        spark.read.parquet(source), spark.read.parquet(benchmark), **options
    )
    clean_docs.write.parquet(output)


def mix(
    spark: SparkSession, source: str, output: str, schedules: str, **options
) -> None:
    """Order documents for training according to per-source mixing schedules (source, weights)."""
    mixing.build_curriculum(
        spark.read.parquet(source), spark.read.parquet(schedules), **options
    ).write.parquet(output)


def shard(spark: SparkSession, source: str, output: str, shards: int) -> None:
    """Split documents into shards of roughly equal byte size, preserving file order."""
    docs = spark.read.parquet(source)
    sharding.write_shards(sharding.assign_shards_in_file_order(docs, shards), output)


def count_tokens(spark: SparkSession, source: str, output: str, rank_file: str) -> None:
    """Write each document with its token count and the tree used to update the count incrementally after edits."""
    TokenIndex(rank_file).build(spark.read.parquet(source)).write.parquet(output)


def edit(
    spark: SparkSession, source: str, output: str, rank_file: str, edits: str
) -> None:
    """Apply lists of edits (doc_id, edits), one per document, to the output of count-tokens."""
    docs_with_edits = spark.read.parquet(source).join(
        spark.read.parquet(edits).select("doc_id", "edits"), "doc_id", "left"
    )
    TokenIndex(rank_file).apply_edits(docs_with_edits).write.parquet(output)


def neighbours(
    spark: SparkSession, source: str, output: str, queries: str, k: int = 10, **options
) -> None:
    """Find each query's approximate nearest neighbors among the vectors (vec_id, embedding)."""
    index = dimension_scan.build(spark.read.parquet(source), k, **options)
    index.search(spark.read.parquet(queries), k).write.parquet(output)


def align(
    spark: SparkSession, source: str, output: str, a_file: str, b_file: str
) -> None:
    """Write each document with its tokens from two tokenizers, their aligned groups and their overlaps."""
    alignment.TokenizerAligner(a_file, b_file).align(
        spark.read.parquet(source)
    ).write.parquet(output)


def mine_negatives(
    spark: SparkSession, source: str, output: str, anchors: str, **options
) -> None:
    """Mine training triplets for the anchors from labeled vectors (vec_id, label, embedding)."""
    hard_negatives.Miner(**options).mine(
        spark.read.parquet(anchors), spark.read.parquet(source)
    ).write.parquet(output)


def words_in(path: str) -> list[str]:
    """Read whitespace-separated words from a local text file."""
    return Path(path).read_text(encoding="utf-8").split()


# Required and optional arguments for each command, with their types. Omitted options use the operator's default.
COMMANDS: dict[Callable, tuple[dict, dict]] = {
    archive: ({"captured-at": datetime.fromisoformat}, {"file-bytes": int}),
    audit: ({"replica": str}, {}),
    extract: ({}, {}),
    drop_boilerplate: ({}, {"max-share": float, "min-pages": int}),
    drop_junk: ({}, {"stop-words": words_in}),
    train: ({"labels": str}, {"epochs": int, "learners": int, "max-examples": int}),
    score: ({"model": str}, {}),
    deduplicate: ({}, {"shingle-words": int, "min-percent": int}),
    decontaminate: ({"benchmark": str}, {"shingle-words": int, "min-percent": int}),
    mix: ({"schedules": str}, {"budget-share": float, "max-epochs": int, "seed": int}),
    shard: ({"shards": int}, {}),
    count_tokens: ({"rank-file": str}, {}),
    edit: ({"rank-file": str, "edits": str}, {}),
    neighbours: (
        {"queries": str},
        {"k": int, "target-recall": float, "sample-rows": int},
    ),
    align: ({"a-file": str, "b-file": str}, {}),
    mine_negatives: (
        {"anchors": str},
        {"positives": int, "negatives": int, "min-percent": int, "max-percent": int},
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    return int(
        command(build_session(f"corpus-{command.__name__}"), **arguments) is False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m econlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("source", help="the input")
        subparser.add_argument("output", help="a new folder for the result")
        for name, arg_type in (required | optional).items():
            subparser.add_argument(
                f"--{name}",
                type=arg_type,
                required=name in required,
                default=argparse.SUPPRESS,
            )
    return parser
