"""Quantized vector storage: train codebooks once, encode new vectors incrementally, and search the codes."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from econlake import schemas
from econlake.functions.codebooks import Codebook
from econlake.functions.vectors import fingerprint, is_usable
from econlake.operators import quantization
from econlake.operators.search import MAX_HITS, to_knn_queries
from econlake.operators.vector_table import VECTOR_KEY, differences, filter_searchable
from econlake.plans.lake import Lake
from econlake.session import materialize
from econlake.sources.builds import VersionedDirectory
from econlake.sources.tables import Table, last_written


@dataclass(frozen=True)
class QuantizedVectorStore:
    """A named set of codebooks and quantized codes in the lake. Codes are 1/32 the size of the original vectors."""

    lake: Lake
    name: str

    def exists(self) -> bool:
        """Return whether a completed build exists."""
        return self._builds().exists()

    def build(
        self, vectors: DataFrame, sample_rows: int = quantization.SAMPLE_ROWS
    ) -> None:
        """Train a codebook per type on at most `sample_rows` of its usable vectors, then encode all usable vectors."""
        build_dir = self._builds().start()
        usable = vectors.filter(is_usable("embedding"))
        codebooks_table = self._codebooks(build_dir)
        codebooks_table.replace(quantization.fit(usable, MAX_HITS, sample_rows))
        codes = materialize(
            quantization.encode(usable, codebooks_table.read()), "codes"
        )
        self._codes(build_dir).replace(
            codes.repartitionByRange("ref_type", "cell", "ref_id")
        )
        self._builds().publish(build_dir)

    def update(self, vectors: DataFrame) -> None:
        """Encode vectors with the stored codebooks and upsert their codes. Unusable vectors have their codes cleared.

        Codebooks are trained only for types that have none yet. The update is idempotent.
        """
        build_dir = self._builds().current()
        usable = vectors.filter(is_usable("embedding"))
        codebooks_table = self._codebooks(build_dir)
        new_type_vectors = usable.join(
            codebooks_table.read().select("ref_type"), "ref_type", "left_anti"
        )
        if not new_type_vectors.isEmpty():
            codebooks_table.append(quantization.fit(new_type_vectors, MAX_HITS))
        codes = quantization.encode(usable, codebooks_table.read())
        unusable = vectors.filter(~is_usable("embedding"))
        self._codes(build_dir).append(
            codes.unionByName(unusable.select(VECTOR_KEY), allowMissingColumns=True)
        )
        self._codes(build_dir).fold()

    def differences(self, vectors: DataFrame) -> DataFrame:
        """Diff the given usable vectors against the encoded ones, returning the `change` for each differing key."""
        stored_codes = (
            self._codes(self._builds().current()).read().dropna(subset="cell")
        )
        return differences(
            vectors.select(*VECTOR_KEY, fingerprint("embedding")), stored_codes
        )

    def codebooks(self) -> DataFrame:
        """Return one row per type, with its codebook and default number of probes."""
        return self._codebooks(self._builds().current()).read()

    def restored(self) -> DataFrame:
        """Decode the stored codes, returning each key with its `code` and reconstructed vector (`restored`)."""
        build_dir = self._builds().current()
        return quantization.decode(
            self._codes(build_dir).read().dropna(subset="code"),
            self._codebooks(build_dir).read(),
        )

    def search(
        self,
        ref_type: str,
        searches: DataFrame,
        vectors: DataFrame,
        shortlist: int = quantization.SHORTLIST_SIZE,
        probes: int | None = None,
    ) -> DataFrame:
        """Retrieve `shortlist` candidates from the codes for each valid search, then rerank with the original `vectors`.

        Returns `query_id`, `rank`, `item_id` and `similarity`. The result is exact with 256 probes
        and a shortlist as large as the table.
        """
        if shortlist < 1:
            raise ValueError(
                f"the shortlist must hold at least 1 item, not {shortlist}"
            )
        build_dir = self._builds().current()
        queries = to_knn_queries(searches)
        type_filter = col("ref_type") == ref_type
        if (
            codebook_row := self._codebooks(build_dir)
            .read()
            .filter(type_filter)
            .first()
        ):
            codebook = Codebook.from_bytes(
                codebook_row.coarse, codebook_row.fine, codebook_row.words
            )
            codes = (
                self._codes(build_dir).read().filter(type_filter).dropna(subset="cell")
            )
            candidates = quantization.shortlists(
                queries,
                codes,
                codebook,
                probes or codebook_row.probes,
                shortlist,
                MAX_HITS,
            )
        else:
            candidates = queries.select("query_id", lit("").alias("item_id")).limit(0)
        return quantization.rerank(
            materialize(candidates, "shortlists"),
            queries,
            filter_searchable(vectors, ref_type),
            MAX_HITS,
        )

    def _builds(self) -> VersionedDirectory:
        return VersionedDirectory(
            self.lake.spark, f"{self.lake.root}/codes/{self.name}"
        )

    def _codebooks(self, build_dir: str) -> Table:
        return Table(self.lake.spark, f"{build_dir}/codebooks", schemas.CODEBOOKS)

    def _codes(self, build_dir: str) -> Table:
        table_options = {
            "sort_by": ("ref_type", "cell"),
            "key": tuple(VECTOR_KEY),
            "merge": partial(last_written, key=VECTOR_KEY),
        }
        return Table(
            self.lake.spark,
            f"{build_dir}/codes",
            schemas.QUANTIZED_VECTORS,
            **table_options,
        )
