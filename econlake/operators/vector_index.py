"""Inverted-file (IVF) index for approximate nearest-neighbour search (Jegou, Douze and Schmid, 2011).

Spherical k-means clusters the n vectors of each `ref_type` into about sqrt(n) cells. A search compares
each query only with the members of its nearest cells and returns their exact similarity.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from econlake.functions.batches import limit_batch_size
from econlake.functions.keys import hash_to_fraction
from econlake.functions.vectors import direction_hash, is_usable, pack
from econlake.operators import neighbors
from econlake.operators.centres import (
    MAX_BROADCAST_CENTROIDS,
    Centroids,
    compute_centroids,
)
from econlake.operators.ranking import first_per_group, top_n_per_group
from econlake.operators.regions import RoutedCentroids
from econlake.session import materialize

SETTLED_SHARE = 0.9
SAMPLED_PER_CELL = 64
# Approximate number of vectors per type that are compared with all its centroids after each iteration.
AUDITED = 8_192
AUDIT_MARGIN = 5
FIRST_REGIONS = 8
TARGET_ROUTING_RECALL = 0.99
TARGET_RECALL = 0.98
TUNING_QUERIES = 128

_ITEM_REF_TYPE = "item"
_CELL_KEY = ["ref_type", "cell"]


class VectorIndex(NamedTuple):
    """IVF index: `centres` has one centroid per type and cell; `members` has each vector's `cell` and `centre_similarity`."""

    centres: DataFrame
    members: DataFrame

    def of_type(self, ref_type: str) -> "VectorIndex":
        """Filter the index to a single `ref_type`."""
        return VectorIndex(
            *(table.filter(col("ref_type") == ref_type) for table in self)
        )


def build(
    vectors: DataFrame, broadcast_limit: int = MAX_BROADCAST_CENTROIDS
) -> VectorIndex:
    """Build an index from usable vectors with the columns `ref_type`, `ref_id` and `embedding`."""
    return _cluster_vectors(_materialize_vectors(vectors), broadcast_limit)


def place(centres: DataFrame, vectors: DataFrame) -> VectorIndex:
    """Assign vectors to their nearest cells without updating the centroids. Unusable vectors get a null cell.

    A type with no existing members gets a single new cell for all its vectors.
    """
    usable = _materialize_vectors(vectors.filter(is_usable("embedding")))
    nonempty_centroids = centres.filter("members > 0")
    new_type_vectors = usable.join(
        nonempty_centroids, "ref_type", "left_anti"
    ).withColumn("cell", lit(0))
    new_centroids = compute_centroids(new_type_vectors, _CELL_KEY)
    all_centroids = Centroids(
        materialize(
            nonempty_centroids.select(new_centroids.columns).union(new_centroids),
            "centres",
        )
    )
    assigned = all_centroids.place(usable).drop("direction")
    unusable = vectors.filter(~is_usable("embedding")).select("ref_type", "ref_id")
    return VectorIndex(
        all_centroids.frame, assigned.unionByName(unusable, allowMissingColumns=True)
    )


def with_cell_bounds(centres: DataFrame, members: DataFrame) -> DataFrame:
    """Return the centroids of non-empty cells with `least_similarity`, the minimum member-to-centroid similarity."""
    bounds = members.groupBy(_CELL_KEY).agg(
        F.min("centre_similarity").alias("least_similarity")
    )
    return centres.join(bounds, _CELL_KEY)


def update_centroids(
    centres: DataFrame, left: DataFrame, added: VectorIndex
) -> DataFrame:
    """Incrementally update the cell statistics in `centres` from the removed (`left`) and `added` members.

    A cell's `least_similarity` never increases, so it remains a valid lower bound. Empty cells are dropped.
    """
    inserts = added.members.select(*_CELL_KEY, lit(1), "centre_similarity")
    deltas = centres.select(*_CELL_KEY, "members", "least_similarity").union(inserts)
    deltas = deltas.union(left.select(*_CELL_KEY, lit(-1), lit(None)))
    totals = (
        deltas.groupBy(_CELL_KEY)
        .agg(F.sum("members"), F.min("least_similarity"))
        .toDF(*deltas.columns)
    )
    return added.centres.drop("members").join(totals.filter("members > 0"), _CELL_KEY)


def search(
    index: VectorIndex,
    ref_type: str,
    queries: DataFrame,
    max_k: int,
    probes: int,
    broadcast_limit: int = neighbors.MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Run `neighbors.nearest` within each query's `probes` nearest cells. Probing every cell gives exact results.

    Additional cells are probed if the nearest ones contain fewer than `max_k` vectors.
    """
    type_index = index.of_type(ref_type)
    routed_queries = materialize(
        probe(type_index, queries.withColumn("ref_type", lit(ref_type)), probes, max_k),
        "probes",
    )
    return neighbors.nearest(
        routed_queries, to_knn_corpus(type_index), max_k, broadcast_limit
    )


def search_every_type(
    index: VectorIndex, queries: DataFrame, max_k: int, probes: int
) -> DataFrame:
    """Like `search`, with a separate ranking per `ref_type`. The job count does not depend on the number of types."""
    ref_types = index.centres.agg(collect_set("ref_type")).scalar()
    typed_queries = (
        queries.withColumn("types", ref_types)
        .withColumn("ref_type", explode("types"))
        .drop("types")
    )
    typed_queries = materialize(
        typed_queries.withColumn("query_id", struct("query_id", "ref_type")),
        "typed-queries",
    )

    def qualify_cell(cell: Column) -> Column:
        return concat_ws(":", cell, "ref_type")

    routed_queries = probe(index, typed_queries, probes, max_k).withColumn(
        "cells", transform("cells", qualify_cell)
    )
    corpus = to_knn_corpus(
        index._replace(
            members=index.members.withColumn("cell", qualify_cell(col("cell")))
        )
    )
    hits = neighbors.nearest(materialize(routed_queries, "probes"), corpus, max_k)
    return hits.select("query_id.*", "rank", "item_id", "similarity")


def probe(
    index: VectorIndex, queries: DataFrame, probes: int, min_members: int = 1
) -> DataFrame:
    """Add the `cells` to probe for each query within its `ref_type`, nearest first."""
    keyed_queries = queries.withColumn("ref_id", col("query_id"))
    return (
        Centroids(index.centres)
        .probe(keyed_queries, probes, min_members)
        .drop("ref_id")
    )


def to_knn_corpus(index: VectorIndex) -> DataFrame:
    """Convert the index members to the corpus schema that the nearest-neighbour operators expect."""
    return index.members.select("cell", col("ref_id").alias("item_id"), "embedding")


def probes_for_recall(
    index: VectorIndex,
    ref_type: str | None,
    k: int,
    target: float = TARGET_RECALL,
    trials: int = TUNING_QUERIES,
) -> int:
    """Estimate the number of probes needed to reach `target` recall on a vector's `k` true neighbours.

    Uses an exact search of about `trials` sampled members as ground truth, so the estimate also holds for
    poorly clustered data. If `ref_type` is None, measures all types at once and returns the maximum.
    """
    selected_index = index if ref_type is None else index.of_type(ref_type)
    type_sizes = selected_index.centres.groupBy("ref_type").agg(
        count("*").alias("cells"), F.sum("members").alias("members")
    )
    max_cells = type_sizes.agg(F.max("cells")).first()[0] or 0
    if max_cells <= 1:
        return 1
    hash_fraction = hash_to_fraction(xxhash64("ref_id"))
    sample = selected_index.members.join(
        materialize(type_sizes, "type-sizes"), "ref_type"
    ).filter(hash_fraction <= trials / col("members"))
    query_id = struct("ref_type", "ref_id").alias("query_id")
    queries = sample.select(query_id, "ref_type", lit(k + 1).alias("k"), "embedding")
    routed_queries = materialize(probe(selected_index, queries, max_cells), "trials")

    corpus_by_type = to_knn_corpus(
        selected_index._replace(
            members=selected_index.members.withColumn("cell", col("ref_type"))
        )
    )
    ground_truth = neighbors.nearest(
        routed_queries.withColumn("cells", array("ref_type")), corpus_by_type, k + 1
    )
    non_self_hits = ground_truth.filter("item_id != query_id.ref_id").select(
        "query_id", col("item_id").alias("ref_id")
    )
    hit_cells = non_self_hits.join(
        routed_queries.select("query_id", "ref_type", "cells"), "query_id"
    )
    hit_cells = hit_cells.join(
        selected_index.members.select(*_CELL_KEY, "ref_id"), ["ref_type", "ref_id"]
    )
    probe_depth = percentile_approx(array_position("cells", col("cell")), target)
    return (
        hit_cells.groupBy("ref_type")
        .agg(probe_depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )


def recall(approx_hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Compute per-query recall as the fraction of approximate hits at least as similar as the last exact hit."""
    thresholds = exact_hits.groupBy("query_id").agg(F.min("similarity").alias("floor"))
    correct_count = count_if(col("similarity") >= col("floor"))
    return (
        approx_hits.join(thresholds, "query_id")
        .groupBy("query_id")
        .agg(
            count("*").alias("hits"),
            correct_count.alias("good_hits"),
            (correct_count / count("*")).alias("recall"),
        )
    )


def find_similar_items(
    vectors: DataFrame, k: int, probes: int | None = None
) -> DataFrame:
    """Return each `ref_id`'s approximate `k` nearest neighbours as `query_id`, `rank`, `item_id` and `similarity`.

    Ties are broken by lowest id, so among vectors with the same direction only the k + 1 lowest ids
    can be neighbours. Only those are indexed, which keeps a large group of duplicates from skewing
    a cell. Every duplicate still gets its own results.
    """
    packed = _materialize_vectors(vectors.withColumn("ref_type", lit(_ITEM_REF_TYPE)))
    candidates = top_n_per_group(packed, ["direction"], ["ref_id"], k + 1).drop("rank")
    index = _cluster_vectors(
        materialize(candidates, "listable-vectors"), MAX_BROADCAST_CENTROIDS
    )
    index = index._replace(
        members=materialize(index.members.drop("centre_similarity"), "members")
    )
    return search_excluding_self(
        index,
        _ITEM_REF_TYPE,
        packed,
        k,
        probes or probes_for_recall(index, _ITEM_REF_TYPE, k),
        broadcast_limit=0,
    )


def search_excluding_self(
    index: VectorIndex,
    ref_type: str,
    vectors: DataFrame,
    k: int,
    probes: int,
    broadcast_limit: int = neighbors.MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Like `search`, returning the `k` nearest neighbours of each `ref_id` and excluding self-matches."""
    queries = vectors.select(
        col("ref_id").alias("query_id"), lit(k + 1).alias("k"), "embedding"
    )
    hits = search(index, ref_type, queries, k + 1, probes, broadcast_limit)
    non_self_hits = hits.filter("item_id != query_id").withColumnRenamed(
        "rank", "place"
    )
    return top_n_per_group(non_self_hits, ["query_id"], ["place"], k).select(
        hits.columns
    )


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize the packed vectors and their `direction` hashes once, for reuse in later passes."""
    columns = [
        direction_hash("embedding").alias("direction"),
        pack("embedding").alias("embedding"),
    ]
    return materialize(
        limit_batch_size(vectors).select("ref_type", "ref_id", *columns),
        "packed-vectors",
    )


def _cluster_vectors(vectors: DataFrame, broadcast_limit: int) -> VectorIndex:
    """Fit the centroids on a sample of about SAMPLED_PER_CELL vectors per cell, then refine them on all vectors."""
    num_cells = ceil(sqrt(count("*")))
    # Oversample the seeds by a safe margin. The cutoff limits their window to about 2 * sqrt(n) rows.
    seed_cutoff = (2 * num_cells + 32) / approx_count_distinct("direction")
    counts = count("*").alias("total"), num_cells.alias("wanted")
    fractions = seed_cutoff.alias("cut_off"), least(
        SAMPLED_PER_CELL * num_cells / count("*"), lit(1)
    ).alias("sampled")
    quotas = materialize(vectors.groupBy("ref_type").agg(*counts, *fractions), "quotas")

    def with_audit_fraction(df: DataFrame, row_count: Column) -> DataFrame:
        return df.join(
            quotas.select(
                "ref_type", least(AUDITED / row_count, lit(1)).alias("audited")
            ),
            "ref_type",
        )

    centres = materialize(_sample_initial_centroids(vectors, quotas), "seeds")
    if not quotas.filter("sampled < 1").isEmpty():
        is_sampled = hash_to_fraction(xxhash64("ref_id")) <= col("sampled")
        sample = (
            vectors.join(quotas, "ref_type")
            .filter(is_sampled)
            .select("ref_type", "ref_id", "embedding")
        )
        # Include the seeds in the sample so that no cell starts empty, even with many duplicate vectors.
        sample = sample.union(centres.select(sample.columns)).distinct()
        centres = _settled(
            with_audit_fraction(sample, col("total") * col("sampled")),
            centres,
            broadcast_limit,
        ).centres
    return _settled(
        with_audit_fraction(vectors, col("total")), centres, broadcast_limit
    )


def _settled(
    vectors: DataFrame, centres: DataFrame, broadcast_limit: int
) -> VectorIndex:
    """Run k-means until, for every type, at least SETTLED_SHARE of the vectors are nearest to their own centroid.

    Each iteration routes the vectors once, probing as many regions as earlier audits found necessary.
    Vectors are only reassigned to a nearer centroid, so the loop terminates without an iteration limit.
    """
    centroids = RoutedCentroids(centres, broadcast_limit)
    assigned = vectors
    num_regions = FIRST_REGIONS
    while True:
        assigned = materialize(centroids.route(assigned, num_regions), "assigned")
        centroids.release()
        centroids = RoutedCentroids(
            materialize(compute_centroids(assigned, _CELL_KEY), "centres"),
            broadcast_limit,
        )
        required_regions = (
            _audit_assignments(centroids, assigned)
            .filter("NOT is_settled")
            .agg(F.max("regions"))
            .first()[0]
        )
        if required_regions is None:
            break
        num_regions = max(num_regions, required_regions)
    members = centroids.with_similarity(assigned)
    return VectorIndex(
        centroids.frame,
        members.select("ref_type", "ref_id", "cell", "centre_similarity", "embedding"),
    )


def _audit_assignments(centroids: RoutedCentroids, assigned: DataFrame) -> DataFrame:
    """Return each type's convergence flag (`is_settled`) and the `regions` needed to reach TARGET_ROUTING_RECALL.

    Only the `audited` fraction of the vectors is compared with every centroid. Convergence requires the
    correctly assigned share of that sample to exceed SETTLED_SHARE by AUDIT_MARGIN standard errors.
    The standard error is zero when all vectors are sampled.
    """
    sample = assigned.filter(
        hash_to_fraction(xxhash64("ref_type", "ref_id")) <= col("audited")
    )
    # Materialize between the two steps so that a task does not need a Python worker for each.
    audited = materialize(centroids.assign(sample, "nearest"), "audited")
    audited = audited.withColumn("depth", centroids.depth(col("nearest")))
    accuracy = avg((col("cell") == col("nearest")).cast("int"))
    std_error = sqrt(
        SETTLED_SHARE * (1 - SETTLED_SHARE) * (1 - F.max("audited")) / count("*")
    )
    return audited.groupBy("ref_type").agg(
        (accuracy >= SETTLED_SHARE + AUDIT_MARGIN * std_error).alias("is_settled"),
        percentile_approx("depth", TARGET_ROUTING_RECALL).alias("regions"),
    )


def _sample_initial_centroids(vectors: DataFrame, quotas: DataFrame) -> DataFrame:
    """Sample sqrt(n) distinct directions per type. Sampling by hash keeps task retries deterministic."""
    candidates = vectors.join(quotas, "ref_type").filter(
        hash_to_fraction(col("direction")) <= col("cut_off")
    )
    return (
        first_per_group(candidates, ["ref_type", "direction"], ["ref_id"])
        .withColumn(
            "cell",
            row_number().over(Window.partitionBy("ref_type").orderBy("direction")) - 1,
        )
        .filter(col("cell") < col("wanted"))
        .select(
            "ref_type",
            "ref_id",
            "cell",
            lit(1).cast("long").alias("members"),
            "embedding",
        )
    )
