"""Audit two replicas of a web archive with Merkle trees, descending only into the branches that differ."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    md5,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from econlake.llm import warc
from econlake.session import materialize, run_concurrently, new_scratch_path

# Tree levels below the root: buckets of files, keyed by the leading hex digits of the file name's hash; files;
# successively narrower offset ranges of 2^bits bytes; and finally the records that start in each range.
HASH_PREFIX_DIGITS = 3
RANGE_BITS = (22, 16)
RECORD_DEPTH = len(RANGE_BITS) + 3


@dataclass(frozen=True)
class MerkleTree:
    """The Merkle tree of one replica, stored under `folder` as one (`path`, `hash`) table per depth.

    A record's hash covers its stored bytes, and an internal node's hash covers the sorted names and
    hashes of its children. Paths depend only on file names and offsets, so the trees of two replicas
    align node by node. A saved tree can serve as a manifest for later audits of the same replica.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, spark: SparkSession, archive: str, folder: str) -> "MerkleTree":
        """Hash every byte of an archive once and write its tree to a new folder, bottom-up.

        Subfolders are included, and a file that is not a web archive becomes a single leaf. As usual
        in Spark, empty files are skipped, as are files and folders whose names start with '_' or '.'.
        """
        tree = cls(spark, folder)
        offset_keys = (
            format_string("%012d", shiftright("offset", bits))
            for bits in (*RANGE_BITS, 0)
        )
        path = array(md5("file").substr(1, HASH_PREFIX_DIGITS), "file", *offset_keys)
        non_archive_files = warc.read_non_archive_files(spark, archive).withColumns(
            {"offset": lit(0), "is_intact": lit(True)}
        )
        records = warc.read_archive(spark, archive, with_blocks=False).unionByName(
            non_archive_files, allowMissingColumns=True
        )
        leaves = records.select(
            path.alias("path"),
            col("sha256").alias("hash"),
            "length",
            "is_intact",
            "url",
        )
        leaves.filter("length > 0").write.parquet(tree._table(RECORD_DEPTH))
        for depth in reversed(range(RECORD_DEPTH)):
            child = concat_ws(":", col("path")[depth], F.hex("hash"))
            children = array_join(sort_array(collect_list(child)), "/")
            parents = tree.level(depth + 1).groupBy(
                F.slice("path", 1, depth).alias("parent")
            )
            parents.agg(unhex(sha2(children, 256))).toDF("path", "hash").write.parquet(
                tree._table(depth)
            )
        return tree

    def level(self, depth: int) -> DataFrame:
        """Read the nodes at the given depth. The root is at depth 0; an empty archive has no nodes."""
        schema = "path array<string>, hash binary, length long, is_intact boolean, url string"
        return self.spark.read.schema(schema).parquet(self._table(depth))

    def _table(self, depth: int) -> str:
        return f"{self.folder}/depth-{depth}"


def audit(spark: SparkSession, left_archive: str, right_archive: str) -> DataFrame:
    """Build the Merkle trees of two replicas concurrently and return their `differences`."""
    left, right = run_concurrently(
        spark,
        lambda: MerkleTree.build(
            spark, left_archive, new_scratch_path(spark, "merkle-tree")
        ),
        lambda: MerkleTree.build(
            spark, right_archive, new_scratch_path(spark, "merkle-tree")
        ),
    )
    return differences(left, right)


def differences(left: MerkleTree, right: MerkleTree) -> DataFrame:
    """Return the records that differ between two replicas: `file`, `offset`, `url`, and each side's state, length and SHA-256.

    The roots are compared first; at each later depth, only the children of mismatched nodes are.
    A side's state is `missing` if no record starts at that offset, `corrupt` if the record fails its
    own checksums, and `intact` otherwise. If both sides are intact, one was rewritten. A record found
    unchanged at another offset in the right file has the state `moved` on that side, with the new
    offset in `moved_to`. Identical replicas return no rows, even if both are empty or have the same
    corruption.
    """
    mismatches = _find_hash_mismatches(left.level(0), right.level(0))
    for depth in range(1, RECORD_DEPTH + 1):
        mismatches = materialize(mismatches, "unequal-nodes")
        if mismatches.isEmpty():
            break
        parents = mismatches.select(col("path").alias("parent"))
        is_child = F.slice("path", 1, depth - 1) == col("parent")
        mismatches = _find_hash_mismatches(
            *(
                tree.level(depth).join(parents, is_child, "left_semi")
                for tree in (left, right)
            )
        )

    output_cols = {
        "file": col("file"),
        "offset": col("offset"),
        "url": coalesce("left.url", "right.url"),
    }
    for name in ("left", "right"):
        side = col(name)
        state = (
            when(side.isNull(), "missing")
            .when(side["is_intact"], "intact")
            .otherwise("corrupt")
        )
        output_cols[f"{name}_state"] = state
        output_cols[f"{name}_length"] = side["length"]
        output_cols[f"{name}_sha256"] = lower(F.hex(side["hash"]))
    output_cols["right_state"] = when(isnotnull("moved_to"), "moved").otherwise(
        output_cols["right_state"]
    )
    return _detect_moved_records(mismatches).select(
        *(value.alias(name) for name, value in output_cols.items()), "moved_to"
    )


def _detect_moved_records(mismatches: DataFrame) -> DataFrame:
    """Join each file's mismatched leaves by hash to detect moves, then join the remaining leaves by offset."""
    offset = get("path", RECORD_DEPTH - 1).cast("long").alias("offset")
    leaves = materialize(
        mismatches.select(get("path", 1).alias("file"), offset, "left", "right"),
        "unequal-leaves",
    )

    def select_side(name: str) -> DataFrame:
        side_leaves = leaves.filter(isnotnull(name)).select(
            "file", "offset", name, f"{name}.hash"
        )
        return side_leaves.withColumn(
            "copy",
            row_number().over(Window.partitionBy("file", "hash").orderBy("offset")),
        )

    left = select_side("left")
    right = select_side("right")
    join_keys = ["file", "hash", "copy"]
    moved = left.join(right.withColumnRenamed("offset", "moved_to"), join_keys).drop(
        "hash", "copy"
    )
    left_only = left.join(right, join_keys, "left_anti").drop("hash", "copy")
    right_only = right.join(left, join_keys, "left_anti").drop("hash", "copy")
    return moved.unionByName(
        left_only.join(right_only, ["file", "offset"], "full"), allowMissingColumns=True
    )


def _find_hash_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
    node = struct("hash", "length", "is_intact", "url")
    joined = left.select("path", node.alias("left")).join(
        right.select("path", node.alias("right")), "path", "full"
    )
    return joined.filter(~col("left.hash").eqNullSafe(col("right.hash")))
