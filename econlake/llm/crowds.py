"""Link the members of hot MinHash buckets exactly, without generating all candidate pairs.

A bucket of a million near duplicates needs a million links, not half a trillion. `link_hot_buckets`
finds nearly all of them in linear time by comparing each member with the bucket's representatives.
`find_prefix_matches` then finds the shingles on which sets could still connect two of the resulting
components. For shingles with few matching sets, `open_pairs` generates the candidate pairs. For hot
shingles, as in templated text that has no rare shingle, `link_hot_shingle_components` compares the
sets in tiles, so rejected pairs are never materialized as rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from econlake.llm.components import connected_components
from econlake.llm.frames import broadcast_if_small
from econlake.llm.minhash import MinHash
from econlake.session import materialize

# Approximate number of sets per block, and of representatives per bucket. Reduced to fit the shingle limit.
MAX_BLOCK_SETS = 96
MAX_BLOCK_SHINGLES = 500_000
# A shingle probed by more sets than this is hot and is excluded from pair generation.
MAX_PROBES_PER_SHINGLE = 16
# Approximate number of sets on each side of a tile. Reduced to fit the shingle limit.
TILE_SETS = 2_048
MAX_TILE_SHINGLES = 1_000_000


class PrefixMatches(NamedTuple):
    """Prefix filter output: prefix shingles (`prefixes`), hot shingles (`busy`) and probes for the rest (`seekers`)."""

    prefixes: DataFrame
    busy: DataFrame
    seekers: DataFrame


def link_hot_buckets(
    memberships: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified links (`left`, `right`) that connect most near duplicates in hot buckets.

    `memberships` has one row per `node` and hot `bucket`, with the bucket's number of `members` and
    the size of its `largest` set. Each node is assigned to its largest bucket (`home`). The nodes
    assigned to a bucket are hash-partitioned into blocks of bounded size. Each block is linked in
    one task together with the bucket's representatives, which connect the blocks to each other.
    To choose representatives, members are hashed into slots (`seats`), and each slot keeps the
    member that shares buckets with the most other nodes (`company`).
    """
    capacity = least(
        ceil(MAX_BLOCK_SHINGLES / col("largest")), lit(MAX_BLOCK_SETS)
    ).alias("capacity")
    assignments = memberships.groupBy("node").agg(
        F.max(struct("members", "bucket", capacity)).alias("home"),
        F.sum("members").alias("company"),
    )
    assignments = materialize(
        assignments.select("node", "company", "home.bucket", "home.capacity"),
        "crowd-homes",
    )
    bucket_layout = assignments.groupBy("bucket").agg(
        ceil(count("*") / F.max("capacity")).alias("blocks"),
        least(count("*"), F.max("capacity")).alias("seats"),
    )
    bucket_layout = broadcast_if_small(materialize(bucket_layout, "crowd-blocks"))
    node_hash = xxhash64("node")
    salted = assignments.join(bucket_layout, "bucket").select(
        "bucket", pmod(node_hash, "blocks").alias("block"), "node"
    )

    candidates = memberships.join(bucket_layout, "bucket").join(
        assignments.select("node", "company"), "node"
    )
    representatives = candidates.groupBy("bucket", "blocks", pmod(node_hash, "seats"))
    representatives = representatives.agg(
        F.max(struct("company", "node"))["node"].alias("node")
    )
    replicated = representatives.select(
        "bucket", explode(sequence(lit(0), col("blocks") - 1)).alias("block"), "node"
    )

    min_estimate = minhash.least_estimate()

    def link_block(block: pa.Table) -> pa.Table:
        return _find_spanning_links(block, minhash, min_estimate)

    blocks = salted.union(replicated).distinct().join(sets, "node")
    return blocks.groupBy("bucket", "block").applyInArrow(
        link_block, "left long, right long"
    )


def find_prefix_matches(
    sets: DataFrame, minhash: MinHash, max_seekers: int = MAX_PROBES_PER_SHINGLE
) -> PrefixMatches:
    """Find the prefix shingles shared by `sets` that differ in `component` and could be linked.

    Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008), which have no false negatives. With shingles ordered from rare to
    common, two linked sets must share an early one: the number of shingles from their first shared
    one onward bounds their overlap, and therefore the size of the other set (`reach`). For each
    shingle, sets in the most common component do not probe for matches, so a hot bucket that is
    already connected generates no pairs.
    """
    min_percent = minhash.min_percent
    set_size = col("n_shingles")
    exploded = sets.select(
        "node", "component", "n_shingles", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().filter("count > 1"), "crowd-shingles"
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = exploded.join(broadcast_if_small(shared_shingles), "shingle").withColumn(
        "remaining", remaining
    )
    max_match_size = (
        floor(col("remaining") * (100 + min_percent) / min_percent) - set_size
    )
    prefixes = ranked.filter(100 * col("remaining") >= min_percent * set_size)
    prefixes = materialize(
        prefixes.select(*exploded.columns, max_match_size.alias("reach")),
        "crowd-prefixes",
    )

    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("sets"), F.min(set_size).alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("component", "sets").alias("commonest"),
        F.min("smallest").alias("smallest"),
        count("*").alias("components"),
    )
    shingle_stats = broadcast_if_small(
        materialize(shingle_stats.filter("components > 1"), "crowd-meetings")
    )
    probes = prefixes.join(shingle_stats, "shingle").filter(
        "component != commonest AND reach >= smallest"
    )
    hot_shingles = materialize(
        probes.groupBy("shingle").count().filter(col("count") > max_seekers),
        "busy-shingles",
    )
    return PrefixMatches(
        prefixes, hot_shingles, probes.join(hot_shingles, "shingle", "left_anti")
    )


def open_pairs(meetings: PrefixMatches) -> DataFrame:
    """Return all candidate pairs (`left`, `right`) for shingles that are not hot. The number per set is bounded."""
    return (
        meetings.seekers.alias("one")
        .join(meetings.prefixes.alias("other"), "shingle")
        .filter("one.component != other.component")
        .filter("one.n_shingles <= other.reach AND other.n_shingles <= one.reach")
        .filter("other.component = one.commonest OR one.node < other.node")
        .select(
            least("one.node", "other.node").alias("left"),
            greatest("one.node", "other.node").alias("right"),
        )
    )


def link_hot_shingle_components(
    meetings: PrefixMatches, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified links (`left`, `right`) that connect all components with a match on a hot shingle.

    Components connected through hot shingles form a group (`thicket`). Each group's sets are
    hash-partitioned into blocks, and every pair of blocks is compared in a tile, unless both belong
    to the group's most common component. A group of unlinked sets takes a quadratic number of
    comparisons, but each set is shuffled only once per block.
    """
    hot_prefixes = meetings.prefixes.join(meetings.busy, "shingle", "left_semi")
    min_components = hot_prefixes.groupBy("shingle").agg(
        F.min("component").alias("right")
    )
    edges = (
        hot_prefixes.select("shingle", col("component").alias("left"))
        .distinct()
        .join(min_components, "shingle")
    )
    groups = connected_components(edges).toDF("component", "thicket")
    members = materialize(
        hot_prefixes.select("node", "component", "n_shingles")
        .distinct()
        .join(groups, "component"),
        "met",
    )

    load = greatest(col("n_shingles") / MAX_TILE_SHINGLES, lit(1 / TILE_SETS))
    layout = (
        members.groupBy("thicket", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("thicket")
        .agg(
            max_by("component", "load").alias("commonest"),
            ceil(F.sum("load") - F.max("load")).alias("seeking"),
            ceil(F.max("load")).alias("resting"),
        )
    )
    is_dominant = col("component") == col("commonest")
    num_probe_blocks = col("seeking")

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("node"), num_blocks_col)

    block_id = when(is_dominant, num_probe_blocks + hash_to_block("resting")).otherwise(
        hash_to_block("seeking")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_dominant, num_probe_blocks).otherwise(num_probe_blocks + col("resting"))
        - 1,
    )
    assignments = members.join(materialize(layout, "thickets"), "thicket")
    assignments = assignments.select(
        "node",
        "thicket",
        block_id.alias("block"),
        explode(paired_blocks).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    min_estimate = minhash.least_estimate()

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_cross_component_links(tile, minhash, min_estimate)

    tiles = (
        assignments.withColumns(tile_keys)
        .join(sets, "node")
        .groupBy("thicket", "low", "high")
    )
    return tiles.applyInArrow(link_tile, "left long, right long")


def _find_cross_component_links(
    tile: pa.Table, minhash: MinHash, min_estimate: float
) -> pa.Table:
    """Filter a tile's pairs by signature, verify them on full sets, and return a star graph per merged component.

    Shingles present in every set add a constant to each overlap, and shingles unique to one set add
    nothing, so only the remaining (informative) shingles are compared.
    """
    tile = tile.sort_by("block").combine_chunks()
    components, sizes, blocks = (
        tile[name].to_numpy() for name in ("component", "n_shingles", "block")
    )
    signatures = minhash.as_matrix(tile["signature"].chunk(0))
    shingles = tile["shingles"].chunk(0).flatten()
    _, codes, counts = np.unique(
        shingles.to_numpy(), return_inverse=True, return_counts=True
    )
    is_informative = ((counts > 1) & (counts < len(sizes)))[codes]
    base_overlap = np.count_nonzero(counts == len(sizes))
    end_offsets = is_informative.cumsum()[sizes.cumsum() - 1]
    informative_codes = pa.LargeListArray.from_arrays(
        np.insert(end_offsets, 0, 0), codes[is_informative]
    )

    in_probe = np.zeros(len(counts), bool)
    labels = components.copy()
    second_block_start = np.searchsorted(blocks, blocks[-1])
    for i in range(second_block_start, len(sizes)):
        stop = second_block_start or i
        is_candidate = (
            minhash.estimates(signatures[:stop], signatures[i]) >= min_estimate
        )
        candidates = np.flatnonzero(is_candidate & (labels[:stop] != labels[i]))
        probe_codes = informative_codes[i].values.to_numpy()
        candidate_codes = informative_codes.take(candidates)
        in_probe[probe_codes] = True
        overlaps = np.diff(
            np.insert(in_probe[candidate_codes.flatten().to_numpy()].cumsum(), 0, 0)[
                candidate_codes.offsets.to_numpy()
            ]
        )
        in_probe[probe_codes] = False
        linked = candidates[
            minhash.is_linked(base_overlap + overlaps, sizes[i], sizes[candidates])
        ]
        labels[np.isin(labels, labels[linked])] = labels[i]
    edges = pa.table({"left": labels, "right": components}).filter(labels != components)
    return edges.group_by(edges.column_names).aggregate([])


def _find_spanning_links(
    block: pa.Table, minhash: MinHash, min_estimate: float
) -> pa.Table:
    """Filter a block's pairs by signature, verify unconnected ones on full sets, and return a star graph per component."""
    nodes = block["node"].to_numpy()
    sizes = block["n_shingles"].to_numpy()
    signatures = minhash.as_matrix(block["signature"].combine_chunks())
    vocabulary, codes = np.unique(
        block["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_probe = np.zeros(len(vocabulary), bool)
    labels = nodes.copy()
    for i in range(1, len(nodes)):
        estimates = minhash.estimates(signatures[:i], signatures[i])
        in_probe[sets[i]] = True
        for j in np.flatnonzero(estimates >= min_estimate):
            if labels[j] == labels[i]:
                continue
            if minhash.is_linked(
                np.count_nonzero(in_probe[sets[j]]), sizes[i], sizes[j]
            ):
                labels[labels == labels[i]] = labels[j]
        in_probe[sets[i]] = False
    return pa.table({"left": labels, "right": nodes}).filter(labels != nodes)
