"""Predefined corpus queries over a directory of `documents`, `pages`, `labels`, `benchmark` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, get, length, lit

from econlake.functions.text import null_to_empty
from econlake.llm import (
    alignment,
    alignment_digests,
    boilerplate,
    classifier,
    decontamination,
    dimension_scan,
    hard_negatives,
    html_text,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
)
from econlake.llm.minhash import MinHash
from econlake.llm.text import digest
from econlake.llm.token_counts import TokenIndex
from econlake.llm.vocabularies import vocabulary_path
from econlake.session import materialize, ensure_min_partitions
from econlake.sources.inputs import input_path

NUM_SHARDS = 16
TOKEN_COUNT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNMENT_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of three-word shingles."""
    minhash = MinHash(shingle_words=3, min_percent=85)
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, dropping lines that appear on over 10% of its site's pages and on at least two."""
    visible_text = html_text.extract_visible_text(read_table(spark, data_dir, "pages"))
    return boilerplate.drop_boilerplate(
        materialize(visible_text.select("page_id", "url", "text"), "visible-text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    sharded = sharding.assign_shards(
        docs, NUM_SHARDS, order=["doc_id"], size=col("size"), group=col("digest")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def count_tokens_after_edits(
    docs: DataFrame, edits: Column, vocabulary_dir: str | None = None
) -> DataFrame:
    """Materialize a token index, apply each document's `edits`, and return its token counts before and after."""
    index = TokenIndex(vocabulary_path(TOKEN_COUNT_VOCABULARY, vocabulary_dir))
    indexed = materialize(index.build(docs), "token-index")
    return index.apply_edits(
        indexed.withColumns({"tokens_before": col("n_tokens"), "edits": edits})
    ).select(
        "doc_id",
        col("tokens_before").alias("n_tokens"),
        col("n_tokens").alias("edited_tokens"),
        length("text").cast("long").alias("edited_chars"),
        crc32("text").alias("edited_crc32"),
        "encoded_chars",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in a curriculum with weights 1, 2, 3, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.assign_positions(docs, mixing.build_ramped_schedules(docs))
    plan = mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each page."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. 20% of the ids are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = classifier.train(docs, labels).score(docs)
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule violations; `base_failed` flags texts that are too short or too repetitive."""
    base_rule_names = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.assess_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        *("kept", "broken_rules"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours (Euclidean, excluding self) of every row whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return dimension_scan.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def token_alignments(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document, and score its aligned token pairs by their corpus frequency."""
    aligner = alignment.TokenizerAligner(
        *(vocabulary_path(name, vocabulary_dir) for name in ALIGNMENT_VOCABULARIES)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = aligner.derive(
        ensure_min_partitions(docs),
        alignment_digests.columns,
        alignment_digests.DIGEST_SCHEMA,
    )
    digests = materialize(digests.drop("text"), "alignments")
    scored = alignment.score_links(
        digests, materialize(alignment.count_links(digests), "link-counts")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every row whose id is divisible by 50."""
    return mine_triplets(read_table(spark, data_dir, "embeddings"))


def mine_triplets(vectors: DataFrame) -> DataFrame:
    """Run the `hard_negative_triplets` query on any DataFrame of labelled embeddings."""
    return hard_negatives.Miner().mine(vectors.filter(col("vec_id") % 50 == 0), vectors)
