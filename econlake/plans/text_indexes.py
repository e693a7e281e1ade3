"""Persisted text indexes: n-gram posting lists for substring search, and stemmed terms for relevance ranking."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
)

from econlake import schemas
from econlake.operators import gram_lists, lexical, relevance
from econlake.operators.joins import skew_join
from econlake.operators.ranking import top_n_per_group
from econlake.operators.relevance import TermIndex
from econlake.operators.search import MAX_HITS
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.builds import VersionedDirectory
from econlake.sources.tables import Table, last_written

# Target input size per task when splitting new texts into n-grams.
BYTES_PER_TASK = 16 * 2**20
# N-grams longer than a trigram rarely repeat within a block, so a task holds nearly one posting per n-gram.
WIDE_GRAMS_PER_TASK = 500_000


@dataclass(frozen=True)
class GramIndex:
    """A named, incrementally updated n-gram index over items (`item_id`) with any number of texts (`text`).

    An update tokenizes only new texts. Their postings are written first and stay unreferenced until
    the texts are committed, so an interrupted update leaves the previous index intact. Deleting a text
    leaves its postings unreferenced. Longer n-grams give a larger index and fewer candidates.
    """

    lake: Lake
    name: str
    widths: tuple[int, ...] = gram_lists.TRIGRAMS

    def __post_init__(self) -> None:
        if min(self.widths, default=None) != 0:
            raise ValueError(
                "the least width must be 0, which serves the shortest patterns"
            )

    @classmethod
    def of_catalog(cls, lake: Lake) -> "GramIndex":
        """Return the index of indicator names and descriptions, which uses long n-grams to match whole questions."""
        return cls(lake, "catalog", lexical.GRAM_WIDTHS)

    @classmethod
    def of_chunks(cls, lake: Lake) -> "GramIndex":
        """Return the index of report chunks."""
        return cls(lake, "chunks")

    def exists(self) -> bool:
        """Return whether any item has ever been indexed."""
        return self._texts().exists()

    def update(self, texts: DataFrame, items: DataFrame | None = None) -> DataFrame:
        """Sync the index with `texts`, and return each changed `item_id` with its `change`.

        If `items` is given, only those ids are considered. An item with no row in `texts` is deleted, and
        one with only null texts is kept but never matches. Nothing is written if there are no changes.
        """
        stored = self._texts().read().dropna(subset="digest")
        if items is not None:
            texts, stored = (
                df.join(items, "item_id", "left_semi") for df in (texts, stored)
            )
        incoming = materialize(gram_lists.distinct_texts(texts), "texts")
        changes = materialize(
            gram_lists.detect_changes(incoming, stored), "text-changes"
        )
        if changes.isEmpty():
            return changes

        join_keys = ["item_id", "digest"]
        deleted = changes.filter("change = 'deleted'").select("item_id")
        changed = incoming.join(changes, "item_id", "left_semi")
        new_texts = self._unfold(changed.join(stored, join_keys, "left_anti"))
        retained_texts = stored.join(changed, join_keys, "left_semi")
        if self.exists():
            self._texts().append(
                new_texts.unionByName(retained_texts).unionByName(
                    deleted, allowMissingColumns=True
                )
            )
        else:
            self._texts().replace(new_texts)
        self._texts().fold()
        self._lists().fold()
        return changes

    def compact(self) -> None:
        """Compact all updates, and drop the postings of blocks whose texts have all been deleted."""
        self._texts().compact()
        postings = gram_lists.filter_referenced_postings(
            self._lists().read(), self._texts().read()
        )
        self._lists().replace(postings.repartitionByRange("gram", "segment", "block"))

    def holders(self, wanted: DataFrame) -> DataFrame:
        """Return a row for each `item_id` and each `gram` from `wanted` that the item contains."""
        return gram_lists.holders(wanted, self._lists().read(), self._texts().read())

    def search(self, searches: DataFrame, limit: int = MAX_HITS) -> DataFrame:
        """For each valid search, return the first `limit` items containing `q` by `item_id`, with the `total` count.

        Matching is case-insensitive, and '%' and '_' are wildcards. A search with no match returns one row with `rank` 0.
        """
        patterns = searches.select("query_id", lower("q").alias("pattern"))
        texts = self._texts().read()
        postings = self._lists().read()
        matches = materialize(
            gram_lists.matches(patterns, postings, texts, self.widths), "text-matches"
        )
        totals = matches.groupBy("pattern").agg(count("*").alias("total"))
        hits = top_n_per_group(matches, ["pattern"], ["item_id"], limit).join(
            totals, "pattern"
        )
        results = skew_join(patterns, hits, ["pattern"], "left").fillna(
            {"rank": 0, "total": 0}
        )
        return results.select("query_id", "rank", "total", "item_id")

    def _unfold(self, texts: DataFrame) -> DataFrame:
        """Assign each text a slot in a new segment, write the postings, and return the texts with their slots."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_tasks = max(
            self.lake.spark.sparkContext.defaultParallelism,
            total_bytes // BYTES_PER_TASK,
        )
        slot_columns = {
            "segment": lit(self._lists().version() + 1),
            "slot": monotonically_increasing_id(),
        }
        slotted_texts = materialize(
            texts.repartition(num_tasks, "item_id", "digest").withColumns(slot_columns),
            "new-texts",
        )
        required_tasks = (
            total_bytes
            * sum(width > max(gram_lists.TRIGRAMS) for width in self.widths)
            // WIDE_GRAMS_PER_TASK
        )
        self._lists().append(
            gram_lists.postings(
                slotted_texts,
                self.widths,
                required_tasks if required_tasks > num_tasks else None,
            )
        )
        return slotted_texts

    def _texts(self) -> Table:
        merge = partial(last_written, key=["item_id"])
        return self.lake.table(
            f"{self._folder()}/texts",
            schemas.INDEXED_TEXTS,
            key=("item_id",),
            merge=merge,
        )

    def _lists(self) -> Table:
        return self.lake.table(
            f"{self._folder()}/lists", schemas.NGRAM_POSTINGS, sort_by=("gram",)
        )

    def _folder(self) -> str:
        return f"text_indexes/{self.name}/grams-{'-'.join(map(str, self.widths))}"


@dataclass(frozen=True)
class StoredTermIndex:
    """Stemmed terms of the indicator catalog and their statistics, which any catalog change invalidates."""

    lake: Lake

    def exists(self) -> bool:
        """Return whether a build has completed."""
        return self._builds().exists()

    def build(self, indicators: DataFrame) -> TermIndex:
        """Rebuild the index from the indicators' names and descriptions, and return the persisted index."""
        folder = self._builds().start()
        text = concat_ws(" ", "indicator_name", "description")
        items = indicators.select(
            col("indicator_code").alias("item_id"), text.alias("text")
        )
        postings, statistics = self._tables(folder)
        postings.replace(relevance.postings(items))
        statistics.replace(relevance.statistics(postings.read(), items.count()))
        self._builds().publish(folder)
        return self.read()

    def read(self) -> TermIndex:
        """Read the latest build of the index."""
        return TermIndex(
            *(table.read() for table in self._tables(self._builds().current()))
        )

    def _builds(self) -> VersionedDirectory:
        return VersionedDirectory(
            self.lake.spark, f"{self.lake.root}/text_indexes/catalog/terms"
        )

    def _tables(self, folder: str) -> list[Table]:
        table_schemas = {
            "postings": schemas.TERM_POSTINGS,
            "statistics": schemas.TERM_STATISTICS,
        }
        return [
            Table(
                self.lake.spark,
                f"{folder}/{name}",
                table_schemas[name],
                sort_by=("term",),
            )
            for name in table_schemas
        ]


@dataclass(frozen=True)
class TermLists:
    """A named, incrementally updated BM25 index over items (`item_id`) with any number of texts (`text`).

    An item's terms come from all its distinct texts. An update is a single atomic append that writes
    tombstones for the changed items and adds their new terms under a new `segment`.
    Statistics are computed from active entries, so scores always match those of a full rebuild.
    """

    lake: Lake
    name: str

    @classmethod
    def of_chunks(cls, lake: Lake) -> "TermLists":
        """Return the index of report chunks."""
        return cls(lake, "chunks")

    def exists(self) -> bool:
        """Return whether any item has ever been indexed."""
        return self._entries().exists()

    def update(self, texts: DataFrame, items: DataFrame | None = None) -> DataFrame:
        """Sync the index like `GramIndex.update`. Only changed items are stemmed, and no postings are read."""
        table = self._entries()
        entries = table.read()
        stored = _filter_active_entries(entries, "text")
        if items is not None:
            texts, stored = (
                df.join(items, "item_id", "left_semi") for df in (texts, stored)
            )
        incoming = materialize(gram_lists.distinct_texts(texts), "texts")
        changes = materialize(
            gram_lists.detect_changes(incoming, stored), "text-changes"
        )
        if changes.isEmpty():
            return changes

        changed = incoming.join(changes, "item_id", "left_semi")
        segment = lit(table.version() + 1).alias("segment")
        counts = materialize(relevance.term_counts(changed), "term-counts")
        lengths = counts.groupBy("item_id").agg(F.sum("times").alias("length"))
        upserted_items = changes.filter("change != 'deleted'").select(
            "item_id", segment
        )
        entries_by_kind = {
            "posting": skew_join(counts, lengths, ["item_id"]).select("*", segment),
            "item": upserted_items.join(lengths, "item_id", "left").fillna(
                {"length": 0}
            ),
            "text": changed.select("item_id", "digest", segment),
            "retired": _filter_active_entries(entries, "item").join(
                changes, "item_id", "left_semi"
            ),
        }
        tagged_dfs = (
            df.withColumn("kind", lit(kind)) for kind, df in entries_by_kind.items()
        )
        table.append(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
                tagged_dfs,
            )
        )
        table.fold()
        return changes

    def compact(self) -> None:
        """Compact all updates, drop tombstoned entries, and range-partition the files by term."""
        table = self._entries()
        table.replace(
            _filter_active_entries(
                table.read(), "posting", "item", "text"
            ).repartitionByRange(*table.sort_by)
        )

    def search(self, searches: DataFrame, limit: int = MAX_HITS) -> DataFrame:
        """For each valid search, return `rank`, `item_id` and `score` of the top `limit` items matching any term of `q`.

        The `terms_walked` side output records which posting lists had to be fully scanned for each search.
        """
        entries = self._entries().read()
        postings = _filter_active_entries(entries, "posting")
        items = _filter_active_entries(entries, "item")
        hits, scanned_terms = relevance.search_any_term(
            searches, postings.drop("segment", "digest"), items, limit
        )
        self.lake.side_output("terms_walked").replace(scanned_terms)
        return hits

    def _entries(self) -> Table:
        layout = {"partition_by": ("kind",), "sort_by": ("kind", "term", "item_id")}
        return self.lake.table(
            f"text_indexes/{self.name}/term_lists", schemas.TERM_ENTRIES, **layout
        )


def get_chunk_indexes(lake: Lake) -> list[GramIndex | TermLists]:
    """Return the existing text indexes over report chunks."""
    return [
        index
        for index in (GramIndex.of_chunks(lake), TermLists.of_chunks(lake))
        if index.exists()
    ]


def _filter_active_entries(entries: DataFrame, *kinds: str) -> DataFrame:
    tombstones = entries.filter(col("kind") == "retired").select("item_id", "segment")
    return entries.filter(col("kind").isin(*kinds)).join(
        tombstones, tombstones.columns, "left_anti"
    )
