"""Embedding models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from numpy.typing import ArrayLike

from econlake.functions.vectors import DIMENSIONS

# Retrieval models embed documents and queries differently.
DOCUMENT_MODE = "retrieval_document"
QUERY_MODE = "retrieval_query"


class Embedder(Protocol):
    """A picklable embedding model. `name` is stored with each vector so stale embeddings can be detected."""

    name: str
    dimensions: int

    def embed(self, texts: Sequence[str], mode: str) -> ArrayLike:
        """Return one vector per text. Raise ConnectionError or TimeoutError for retryable failures."""


@dataclass(frozen=True)
class HashingEmbedder:
    """An offline stub that hashes the byte trigrams of the whole text, so similar strings get similar vectors.

    It can run every job end to end but captures no semantics.
    """

    name: str = "hashed-trigrams"
    dimensions: int = DIMENSIONS

    def embed(self, texts: Sequence[str], mode: str) -> np.ndarray:
        weights = np.sqrt([self._trigram_counts(text) for text in texts])
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    def _trigram_counts(self, text: str) -> np.ndarray:
        data = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8).astype(np.uint32)
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hashes = trigrams * np.uint32(2_654_435_761) >> 12
        return np.bincount(hashes % self.dimensions, minlength=self.dimensions)
