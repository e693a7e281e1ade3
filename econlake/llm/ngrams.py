"""64-bit hashes of words and word n-grams, for code that runs on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Number of texts tokenized at a time. Batching bounds memory while hashing each distinct word only once per batch.
TEXT_BATCH_SIZE = 512


def hash_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text, in order. Words are split on ASCII whitespace; a null text has none."""
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        tokens = pc.ascii_split_whitespace(
            texts.slice(start, TEXT_BATCH_SIZE).fill_null("")
        )
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        token_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        is_word = pc.binary_length(vocabulary).to_numpy() > 0
        for text_token_ids in np.split(token_ids, tokens.offsets.to_numpy()[1:-1]):
            yield hashes[text_token_ids[is_word[text_token_ids]]]


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every n-gram of `width` words, or an empty array if there are fewer words."""
    hashes = np.full(max(len(word_hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        # An odd multiplier (2^64 divided by the golden ratio) and an xorshift make the hash depend on word order.
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes
