"""Builders for small synthetic corpora, and pure-Python reference implementations of the operators."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"
PYTHON_NODES = re.compile("Python|InArrow|InPandas|ExistingRDD")

# Names that the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "rank",
    "count",
    "digest",
    "slice",
    "serial",
    "offset",
    "node",
    "page",
    "line",
    "a.b `c`",
)


def generate_words(length: int, seed: int = 0) -> list[str]:
    """Generate random, mostly unique words with a stop word at every fourth position."""
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(10**6)}" if position % 4 else "the"
        for position in range(length)
    ]


def perturb_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    return [
        f"{word}{mark}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_documents(spark, texts: list) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with sequential IDs starting at 0."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return frame(spark, DOCUMENT_SCHEMA, list(enumerate(joined_texts)))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("theirs").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(result) -> None:
    assert len(set(result.column_names)) == result.num_columns
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"theirs"}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def first_ids(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    adjacency, component_ids = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def brute_force_similar_pairs(sets: dict, threshold_percent: int) -> list[tuple]:
    """Return the ID pairs of all overlapping sets whose Jaccard similarity is at least `threshold_percent`."""
    pairs = []
    for left_id, right_id in combinations(sorted(sets), 2):
        overlap = len(sets[left_id] & sets[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[left_id]) + len(sets[right_id]) - overlap
        ):
            pairs.append((left_id, right_id))
    return pairs


def make_embeddings(spark, vectors: list, labels: list | None = None) -> DataFrame:
    """Build an embeddings DataFrame from vectors and optional labels, with sequential IDs starting at 0."""
    records = [
        (i, vector, labels[i] if labels else 0) for i, vector in enumerate(vectors)
    ]
    return frame(spark, EMBEDDING_SCHEMA, records)


def brute_force_knn(records: list[tuple], is_query, k: int = 10) -> list[tuple]:
    """Return (query ID, rank, neighbor ID, distance) for each query's `k` nearest (ID, vector) records."""
    max_dim = max(len(vector) for _, vector in records)
    hits = []
    vectors = {
        vec_id: vector + [0.0] * (max_dim - len(vector)) for vec_id, vector in records
    }
    for query_id in filter(is_query, vectors):
        neighbors = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, neighbor_id, distance)
            for rank, (distance, neighbor_id) in enumerate(neighbors[:k], 1)
        ]
    return sorted(hits)
