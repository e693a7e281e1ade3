"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's output and the input table directory. All
stages but the last preserve the columns of `documents`, regardless of their names. No stage
truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from econlake.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
)
from econlake.llm.cli import words_in
from econlake.llm.minhash import MinHash
from econlake.llm.queries import NUM_SHARDS, read_table
from econlake.session import build_session, materialize


def drop_low_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stop_words: Sequence[str] = quality_rules.STOP_WORDS,
) -> DataFrame:
    """Keep documents that pass every quality rule.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together.
    """
    return quality_rules.filter_by_quality(docs, stop_words=stop_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Only one of any duplicate or tied rows is kept, and null ids rank last. Texts without words are always kept.
    """
    return near_duplicates.deduplicate_documents(
        docs, MinHash(shingle_words=5, min_percent=80)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and duplicates of clean rows are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and sort the documents into training order.

    A null source is treated as its own source. Texts without words are dropped. Duplicate rows stay
    adjacent, and other ties in schedule time are broken by source and a seeded hash.
    """
    return mixing.build_curriculum(docs, mixing.build_ramped_schedules(docs))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards in file order to preserve the curriculum.

    A null text has size 1, and each duplicate row gets its own slot. `size`, `shard` and `slot`
    overwrite any input columns with those names.
    """
    return sharding.assign_shards_in_file_order(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Apply the stages to `documents`, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "inputs", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--stop-words",
        type=words_in,
        default=quality_rules.STOP_WORDS,
        help="file of function words",
    )
    args = parser.parse_args()
    stages = dict(
        STAGES, quality_rules=partial(drop_low_quality, stop_words=args.stop_words)
    ).items()
    sharding.write_shards(
        run(build_session("corpus-pipeline"), args.inputs, list(stages)), args.output
    )


if __name__ == "__main__":
    main()
