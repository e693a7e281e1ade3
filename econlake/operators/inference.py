"""Batch model inference on executors. A call that exhausts its retries produces error rows instead of failing the job.

Spark may recompute a lazy DataFrame many times, so materialize these results before using them. Work
is partitioned by row count: a lost task repeats at most `rows_per_task` calls, and a job that commits
after each wave loses at most `rows_per_wave` when it is interrupted.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import DataType, StructType

from econlake import schemas
from econlake.functions.batches import map_batches
from econlake.models.embedders import Embedder
from econlake.models.text import SYSTEM_PROMPT, Prompt, TextModel
from econlake.retries import RetryPolicy
from econlake.session import materialize, new_scratch_path


@dataclass(frozen=True)
class EmbeddingConfig:
    """An embedding model and its inference settings. `tasks` caps concurrency for a rate-limited service."""

    model: Embedder
    batch_size: int = 64
    retry: RetryPolicy = RetryPolicy(attempts=5)
    tasks: int | None = None
    rows_per_task: int = 5_000
    rows_per_wave: int = 2_000_000

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(
                f"the batch size must be at least 1, not {self.batch_size}"
            )

    def apply(self, df: DataFrame, column: str, mode: str) -> DataFrame:
        """Add an `embedding` or an `error` for each text in `column`. Null and empty texts are not sent to the model."""

        def embed_batch(batch: pa.RecordBatch) -> tuple[pa.Array, list]:
            non_empty_indices = pc.indices_nonzero(
                pc.binary_length(batch[column])
            ).to_pylist()
            embeddings = [None] * len(batch)
            errors = ["there is no text to embed"] * len(batch)
            for start in range(0, len(non_empty_indices), self.batch_size):
                request_indices = non_empty_indices[start : start + self.batch_size]
                vectors, error = _try_call(
                    self._call, batch[column].take(request_indices).to_pylist(), mode
                )
                for i, row_index in enumerate(request_indices):
                    embeddings[row_index], errors[row_index] = (
                        None if error else vectors[i]
                    ), error
            return pa.array(embeddings, pa.list_(pa.float32())), errors

        return _apply_model(
            df,
            embed_batch,
            "embedding",
            schemas.VECTOR,
            self.tasks or _get_task_count(df, self.rows_per_task),
        )

    def _call(self, texts: Sequence[str], mode: str) -> np.ndarray:
        vectors = np.asarray(self.retry.call(self.model.embed, texts, mode), np.float32)
        if (
            vectors.shape != (len(texts), self.model.dimensions)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"expected {len(texts)} finite vectors of {self.model.dimensions} components"
            )
        return vectors


@dataclass(frozen=True)
class GenerationConfig:
    """A text model and its inference settings. `tasks` caps concurrency for a rate-limited service."""

    model: TextModel
    retry: RetryPolicy = RetryPolicy(attempts=3)
    tasks: int | None = None
    rows_per_task: int = 500
    rows_per_wave: int = 100_000

    def apply(self, prompts: DataFrame, instructions: str = SYSTEM_PROMPT) -> DataFrame:
        """Add the model's `answer` or an `error` to each row, given its `prompt` and `citable` citation markers."""

        def generate_batch(batch: pa.RecordBatch) -> tuple[pa.Array, tuple]:
            requests = zip(batch["prompt"].to_pylist(), batch["citable"].to_pylist())
            answers, errors = zip(
                *(
                    _try_call(self._call, Prompt(instructions, *request))
                    for request in requests
                )
            )
            return pa.array(answers, pa.string()), errors

        return _apply_model(
            prompts,
            generate_batch,
            "answer",
            schemas.STRING,
            self.tasks or _get_task_count(prompts, self.rows_per_task),
        )

    def _call(self, prompt: Prompt) -> str:
        answer = self.retry.call(self.model.complete, prompt)
        if not isinstance(answer, str):
            raise TypeError(f"expected text, not {type(answer).__name__}")
        return answer


def split_into_waves(
    pending: DataFrame,
    key: Sequence[str],
    rows_per_wave: int,
    num_waves: int | None = None,
) -> list[DataFrame]:
    """Materialize the pending rows and hash-partition them by key into `num_waves` (default: based on row count)."""
    pending, spark = materialize(pending, "model-inputs"), pending.sparkSession
    num_waves = num_waves or math.ceil(pending.count() / rows_per_wave)
    if num_waves <= 1:
        return [pending]
    scratch_path = new_scratch_path(spark, "waves")
    with_wave = pending.withColumn("wave", pmod(xxhash64(*key), num_waves))
    with_wave.hint("rebalance", "wave").write.partitionBy("wave").parquet(scratch_path)
    staged = spark.read.schema(with_wave.schema).parquet(scratch_path)
    return [
        staged.filter(col("wave") == wave).drop("wave") for wave in range(num_waves)
    ]


def _get_task_count(df: DataFrame, rows_per_task: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / rows_per_task),
    )


def _apply_model(
    df: DataFrame,
    predict_fn: Callable,
    output_col: str,
    output_type: DataType,
    num_tasks: int,
) -> DataFrame:
    def append_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results, errors = predict_fn(batch)
            yield batch.append_column(output_col, results).append_column(
                "error", pa.array(errors, pa.string())
            )

    schema = (
        StructType(list(df.schema))
        .add(output_col, output_type)
        .add("error", schemas.STRING)
    )
    return map_batches(df.repartition(num_tasks), append_predictions, schema)


def _try_call(func: Callable, *args: object) -> tuple:
    try:
        return func(*args), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
