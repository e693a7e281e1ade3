"""Near-duplicate detection: LSH banding, b-bit similarity estimates, exact verification and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from econlake.llm import crowds
from econlake.llm.components import connected_components
from econlake.llm.frames import broadcast_if_small, pack_rows, sparse_join, unpack_rows
from econlake.llm.minhash import MinHash
from econlake.llm.text import digest
from econlake.operators.ranking import first_per_group
from econlake.session import materialize

# Hot buckets, with more distinct texts than this, are not expanded into pairs; `crowds` links their members.
MAX_SMALL_BUCKET_SIZE = 16


def find_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` for each row of (`doc_id`, `text`).

    `component_id` is the smallest id in the row's connected component, including its own, and
    `kept` is true if it equals the row's id. Texts are compared in full, and every link is verified
    on the complete shingle sets. Null texts and texts without words have no shingles and match nothing.

    Matching is by text, not by id: duplicate rows get identical results, and rows that only share
    an id are unrelated. `component_id` is null only if the component has no non-null id. Empty
    input gives empty output.
    """
    sketches = _build_sketches(docs, minhash)
    grouped = sketches.join(
        _assign_components(docs, sketches, minhash), "digest", "left"
    )
    component_id = coalesce("first_id", "doc_id")
    is_canonical = col("doc_id").eqNullSafe(component_id)
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def deduplicate_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_duplicate_groups` keeps, with the input schema. Ties within a group keep one row."""
    groups = broadcast_if_small(
        _assign_components(docs, _build_sketches(docs, minhash), minhash)
    )
    # A non-nullable join key gives both joins the same input, so they can reuse one shuffle if they need any.
    keyed = pack_rows(docs, digest=coalesce(digest("text"), lit(b"")))
    canonical_rows = keyed.join(groups, "digest").filter(
        col("row.doc_id").eqNullSafe(col("first_id"))
    )
    unique_rows = keyed.join(groups, "digest", "left_anti")
    return unpack_rows(unique_rows).union(
        unpack_rows(first_per_group(canonical_rows, ["component"], ["digest"]))
    )


def _build_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketches = docs.select(
        "doc_id", digest("text").alias("digest"), minhash.sketch("text").alias("sketch")
    )
    return materialize(sketches.select("doc_id", "digest", "sketch.*"), "sketches")


def _assign_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the `component` and its `first_id` for the `digest` of every text with an exact or near duplicate.

    Exact duplicates are collapsed map-side, so each distinct text is a single node in the graph.
    """
    non_empty = sketches.filter("n_shingles > 0")
    distinct_texts = first_per_group(non_empty, ["digest"], [asc_nulls_last("doc_id")])
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )
    components = connected_components(_find_links(docs, nodes, minhash))
    exact_duplicates = non_empty.groupBy("digest").count().filter("count > 1")

    annotated_nodes = nodes.join(components, "node", "left").join(
        exact_duplicates, "digest", "left"
    )
    members = annotated_nodes.filter("component IS NOT NULL OR count IS NOT NULL")
    component = coalesce("component", "node").alias("component")
    members = materialize(members.select("digest", "doc_id", component), "members")
    first_ids = materialize(
        members.groupBy("component").agg(F.min("doc_id").alias("first_id")), "first-ids"
    )
    return materialize(members.drop("doc_id").join(first_ids, "component"), "groups")


def _find_links(docs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return enough verified links between nodes to preserve the connected components of the full similarity graph."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = node_buckets.groupBy("bucket").agg(
        count("*").alias("members"), F.max("n_shingles").alias("largest")
    )
    shared_buckets = broadcast_if_small(
        materialize(bucket_sizes.filter("members > 1"), "shared-buckets")
    )
    members = materialize(
        node_buckets.drop("n_shingles").join(shared_buckets, "bucket"), "bucket-members"
    )
    is_small = col("members") <= MAX_SMALL_BUCKET_SIZE

    hot_members = members.filter(~is_small)
    hot_nodes = materialize(
        hot_members.select("node", lit(True).alias("is_crowded")).distinct(),
        "crowded-nodes",
    )
    pairs = _join_endpoints(
        _generate_bucket_pairs(members.filter(is_small)),
        hot_nodes,
        "is_crowded",
        "left",
    )
    pairs = _filter_candidate_pairs(
        pairs.filter("left_is_crowded IS NULL OR right_is_crowded IS NULL"),
        nodes,
        minhash,
    )

    candidate_nodes = pairs.select(explode(array("left", "right")).alias("node")).union(
        hot_nodes.select("node")
    )
    shingle_sets = _build_shingle_sets(
        docs, nodes.join(candidate_nodes, "node", "left_semi"), minhash
    )
    if hot_nodes.isEmpty():
        return _verify_pairs(pairs, shingle_sets, minhash)

    hot_sets = shingle_sets.join(broadcast_if_small(hot_nodes), "node", "left_semi")
    signatures = nodes.select("node", "signature")
    hot_components = connected_components(
        crowds.link_hot_buckets(hot_members, hot_sets.join(signatures, "node"), minhash)
    )
    labelled_sets = hot_sets.join(broadcast_if_small(hot_components), "node", "left")
    labelled_sets = labelled_sets.withColumn("component", coalesce("component", "node"))
    prefix_matches = crowds.find_prefix_matches(labelled_sets, minhash)
    unresolved_pairs = _filter_candidate_pairs(
        crowds.open_pairs(prefix_matches), nodes, minhash
    )
    links = _verify_pairs(pairs.union(unresolved_pairs), shingle_sets, minhash).union(
        hot_components
    )
    if prefix_matches.busy.isEmpty():
        return links
    return links.union(
        crowds.link_hot_shingle_components(
            prefix_matches, labelled_sets.join(signatures, "node"), minhash
        )
    )


def _generate_bucket_pairs(small_buckets: DataFrame) -> DataFrame:
    """Return the distinct node pairs that share a bucket.

    Near duplicates collide in many bands, so member lists are deduplicated before pairs are generated.
    """
    member_lists = small_buckets.groupBy("bucket").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    left_nodes = (
        member_lists.select("nodes")
        .distinct()
        .select("nodes", posexplode("nodes").alias("place", "left"))
    )
    return left_nodes.select(
        "left",
        explode(F.slice("nodes", col("place") + 2, MAX_SMALL_BUCKET_SIZE)).alias(
            "right"
        ),
    ).distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    with_signatures = _join_endpoints(
        pairs.select("left", "right").distinct(), nodes, "signature"
    )
    candidates = with_signatures.filter(
        minhash.is_plausible("left_signature", "right_signature")
    )
    return materialize(candidates.select("left", "right"), "candidates")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the shingle sets for `nodes`, which is much cheaper than storing the sets of all texts."""
    required_nodes = materialize(
        nodes.select("digest", "node", "n_shingles"), "wanted-texts"
    )
    texts = sparse_join(
        docs.select(digest("text").alias("digest"), "text"), required_nodes, "digest"
    )
    distinct_texts = first_per_group(texts, ["node"], ["n_shingles"])
    return materialize(
        distinct_texts.select(
            "node", "n_shingles", minhash.shingles("text").alias("shingles")
        ),
        "shingle-sets",
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def count_shingles(shingles: Column | str) -> Column:
        return size(shingles).cast("long")

    intersection_size = count_shingles(
        array_intersect("left_shingles", "right_shingles")
    )
    is_linked = minhash.is_linked(
        intersection_size,
        count_shingles("left_shingles"),
        count_shingles("right_shingles"),
    )
    return (
        _join_endpoints(pairs, shingle_sets, "shingles")
        .filter(is_linked)
        .select("left", "right")
    )


def _join_endpoints(
    pairs: DataFrame, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a column of `nodes` onto both sides of each pair, as `left_<column>` and `right_<column>`."""
    for side in ("left", "right"):
        pairs = pairs.join(
            nodes.select("node", column).toDF(side, f"{side}_{column}"), side, how
        )
    return pairs
