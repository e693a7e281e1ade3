"""Persistent vector indexes with incremental updates and nearest-neighbour search."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, md5, when

from econlake import schemas
from econlake.functions.vectors import fingerprint, pack
from econlake.operators import pruning, vector_index, vector_table
from econlake.operators.search import MAX_HITS, SIMILAR_ITEMS, to_knn_queries
from econlake.operators.vector_index import TARGET_RECALL, TUNING_QUERIES, VectorIndex
from econlake.operators.vector_table import VECTOR_KEY
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.tables import Table, write_concurrently

# Name of the index and the quantized codes that are kept in sync with the lake's vector table.
SEARCH_INDEX = "vectors"
# Wildcard for `tune_for`: tunes a single probe count for all types.
ALL_TYPES = "*"


@dataclass(frozen=True)
class StoredVectorIndex:
    """A named IVF index in the lake, partitioned by type and cell so that a search reads only the cells it probes.

    Centroids and members must stay consistent, so each build and update writes its own tables, and a
    single-row manifest, written last, points to the current ones. The default probe count is tuned
    to reach a recall of `target` on a sample of about `trials` members.
    """

    lake: Lake
    name: str
    target: float = TARGET_RECALL
    trials: int = TUNING_QUERIES
    drift: float = 0.25

    def exists(self) -> bool:
        """Return whether a build has completed."""
        return self._current().exists()

    def build(self, vectors: DataFrame, tune_for: Sequence[str] = ()) -> VectorIndex:
        """Rebuild the index from the given valid vectors, and return the stored index.

        Also tunes the default probe count for each type in `tune_for`.
        """
        build_id = uuid4().hex
        index = vector_index.build(vectors)
        self._members(build_id).replace(
            _with_partition_column(index.members).hint("rebalance", "kind", "cell")
        )
        self._centres(build_id).replace(
            vector_index.with_cell_bounds(index.centres, self._members(build_id).read())
        )
        return self._publish(build_id, build_id, tune_for)

    def update(self, vectors: DataFrame, tune_for: Sequence[str] = ()) -> VectorIndex:
        """Upsert the given vectors into the index by key, and return the stored index.

        Centroids stay fixed and cell counts are adjusted incrementally. Only the delta since the last build
        is written, so rebuild once it is a large part of the index. Probe counts are tuned for `tune_for`,
        and retuned for all types only once more than a `drift` fraction of members has changed since tuning.
        """
        manifest = self._current().read().first()
        state_id = uuid4().hex
        previous = self._read(manifest.build, manifest.state)
        assigned = vector_index.place(previous.centres, vectors)
        assigned = assigned._replace(
            members=materialize(assigned.members, "placed-vectors")
        )
        prior_changes = (
            self._changes(manifest.state)
            .read()
            .join(assigned.members, VECTOR_KEY, "left_anti")
        )
        centroids = vector_index.update_centroids(
            previous.centres,
            previous.members.join(assigned.members, VECTOR_KEY, "left_semi"),
            assigned,
        )
        changes = prior_changes.unionByName(_with_partition_column(assigned.members))
        write_concurrently(
            [(self._changes(state_id), changes), (self._centres(state_id), centroids)]
        )

        change_count = self._changes(state_id).read().count()
        member_count = previous.centres.agg(F.sum("members")).first()[0] or 0
        if change_count - manifest.changed_when_tuned > self.drift * member_count:
            return self._publish(
                manifest.build,
                state_id,
                sorted({*manifest.probes, *tune_for}),
                {},
                change_count,
            )
        return self._publish(
            manifest.build,
            state_id,
            tune_for,
            manifest.probes,
            manifest.changed_when_tuned,
        )

    def differences(self, vectors: DataFrame) -> DataFrame:
        """Diff the given valid vectors against the index, and return each key's `change`."""
        indexed_fingerprints = self.read().members.select(
            *VECTOR_KEY, fingerprint("embedding")
        )
        return vector_table.differences(
            vectors.select(*VECTOR_KEY, fingerprint(pack("embedding"))),
            indexed_fingerprints,
        )

    def read(self) -> VectorIndex:
        """Return the current version of the index."""
        manifest = self._current().read().first()
        return self._read(manifest.build, manifest.state)

    def search(
        self, ref_type: str, searches: DataFrame, probes: int | None = None
    ) -> DataFrame:
        """Run valid searches against their `probes` nearest cells, defaulting to the tuned probe count."""
        manifest = self._current().read().first()
        index = self._read(manifest.build, manifest.state, ref_type)
        probes = probes or _get_tuned_probes(manifest, ref_type)
        return vector_index.search(
            index, ref_type, to_knn_queries(searches), MAX_HITS, probes
        )

    def search_every_type(
        self, searches: DataFrame, probes: int | None = None
    ) -> DataFrame:
        """Like `search`, but return a result list for each `ref_type` in the index."""
        manifest = self._current().read().first()
        index = self._read(manifest.build, manifest.state)
        probes = probes or _get_tuned_probes(manifest, ALL_TYPES)
        return vector_index.search_every_type(
            index, to_knn_queries(searches), MAX_HITS, probes
        )

    def search_exactly(self, ref_type: str, searches: DataFrame) -> DataFrame:
        """Return the same results as a full scan for valid searches, pruning cells with an angular bound.

        The cells scanned for each search are written to the `cells_read` side output.
        """
        manifest = self._current().read().first()
        index = self._read(manifest.build, manifest.state, ref_type)
        hits, cells_read = pruning.search(
            index, ref_type, to_knn_queries(searches), MAX_HITS
        )
        self.lake.side_output("cells_read").replace(cells_read)
        return hits

    def similar(
        self,
        ref_type: str,
        items: DataFrame,
        k: int = SIMILAR_ITEMS,
        probes: int | None = None,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each distinct `item_id`, excluding the item itself.

        Results have `rank`, `similar_id` and `similarity`. An item that is not indexed gets one row with rank 0.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        manifest = self._current().read().first()
        item_ids = items.select("item_id").dropna().distinct()
        index = self._read(manifest.build, manifest.state, ref_type)
        probes = probes or _get_tuned_probes(manifest, ref_type)
        query_vectors = index.members.join(
            item_ids.toDF("ref_id"), "ref_id", "left_semi"
        )
        hits = vector_index.search_excluding_self(
            index, ref_type, query_vectors, k, probes
        )
        neighbours = hits.toDF("item_id", "rank", "similar_id", "similarity")
        return item_ids.join(neighbours, "item_id", "left").fillna({"rank": 0})

    def _publish(
        self,
        build_id: str,
        state_id: str,
        tune_for: Sequence[str],
        tuned_probes: Mapping[str, int] | None = None,
        change_count: int = 0,
    ) -> VectorIndex:
        index = self._read(build_id, state_id)
        probes = dict(tuned_probes or {})
        for type_name in tune_for:
            ref_type = None if type_name == ALL_TYPES else type_name
            probes[type_name] = vector_index.probes_for_recall(
                index, ref_type, MAX_HITS, self.target, self.trials
            )
        probes_map = map_from_arrays(
            lit(list(probes)), lit(list(probes.values()))
        ).cast("map<string,int>")
        manifest_df = self.lake.spark.range(1, numPartitions=1).select(
            lit(build_id), lit(state_id), probes_map, lit(change_count)
        )
        self._current().replace(
            manifest_df.toDF("build", "state", "probes", "changed_when_tuned")
        )
        return index

    def _read(
        self, build_id: str, state_id: str, ref_type: str | None = None
    ) -> VectorIndex:
        members = self._members(build_id).read()
        changes = self._changes(state_id).read()
        members = members.join(changes, VECTOR_KEY, "left_anti").unionByName(
            changes.filter(isnotnull("cell"))
        )
        members = (
            members
            if ref_type is None
            else members.filter(col("kind") == _type_partition_value(lit(ref_type)))
        )
        return VectorIndex(self._centres(state_id).read(), members.drop("kind"))

    def _current(self) -> Table:
        return self.lake.table(f"indexes/{self.name}/current")

    def _centres(self, state_id: str) -> Table:
        return self.lake.table(
            f"indexes/{self.name}/{state_id}/centres", schemas.STORED_CENTROIDS
        )

    def _changes(self, state_id: str) -> Table:
        return self.lake.table(
            f"indexes/{self.name}/{state_id}/changes",
            schemas.INDEX_MEMBERS,
            sort_by=("kind", "cell"),
        )

    def _members(self, build_id: str) -> Table:
        path = f"indexes/{self.name}/{build_id}/members"
        return self.lake.table(
            path, schemas.INDEX_MEMBERS, partition_by=("kind", "cell")
        )


def _get_tuned_probes(manifest: Row, ref_type: str) -> int:
    if not (probes := manifest.probes.get(ref_type) or manifest.probes.get(ALL_TYPES)):
        raise ValueError(
            f"the index was not tuned for {ref_type}, so give the number of probes"
        )
    return probes


def _with_partition_column(members: DataFrame) -> DataFrame:
    return members.withColumn("kind", _type_partition_value(col("ref_type")))


def _type_partition_value(ref_type: Column) -> Column:
    """Return a path-safe partition value, hashing types that are empty, too long or contain unsafe characters."""
    return when(ref_type.rlike(r"\A[a-z][a-z_]{0,63}\z"), ref_type).otherwise(
        md5(ref_type)
    )
