"""Public tokenizers of two families behind one interface: a space and a text go in, ids with known bytes come out."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# How SentencePiece writes a space.
SPACE_MARKER = "\u2581"
# A tokenizer's results are far larger than their ids, so it is given this many words at a time.
WORD_BATCH_SIZE = 2_048

# The bytes that a byte-level vocabulary writes as their own Latin-1 characters. The others count on from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """`spellings` has the bytes of each id, and `encode` gives the ids of texts that each start with a space.

    If `stops_at_words`, no token holds a space after a visible character, so a text's ids are those of its words.
    """

    spellings: pa.Array
    encode: Callable[[list[str]], list[list[int]]]
    stops_at_words: bool

    def encode_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The ids of each word of a non-empty binary array, and whether they spell it byte for byte."""
        parts = (
            words[start : start + WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(words), WORD_BATCH_SIZE)
        )
        encoded = (
            self.encode([word.decode(errors="replace") for word in part])
            for part in parts
        )
        ids = pa.concat_arrays(
            [pa.array(part, pa.large_list(pa.int32())) for part in encoded]
        )
        spelled = concat_binary_ranges(
            self.spellings.take(ids.flatten()), ids.offsets.to_numpy()
        )
        return ids, pc.equal(spelled, words).to_numpy(zero_copy_only=False)


class VocabularyFile(NamedTuple):
    """The content of a byte-level BPE in the JSON format of `tokenizers`, or of a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a file where the job is submitted; executors need no copy of it."""
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def load(self) -> Vocabulary:
        """The tokenizer, set to add no special tokens and to read their strings as plain text."""
        return (
            _load_byte_level_bpe(self.content.decode())
            if self.is_json
            else _load_sentencepiece(self.content)
        )


def encode_with_vocabularies(
    texts: pa.Array, vocabularies: list[Vocabulary]
) -> list[pa.Array]:
    """For each vocabulary, the ids of a space followed by each of some binary texts, of which there is at least one.

    A text has no ids in any of them if it is empty, or if one cannot spell it. Each distinct word is encoded once.
    """
    nothing, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    spaced = pc.binary_join_element_wise(nothing, texts.cast(pa.large_binary()), space)
    text_edges = _get_offsets(spaced)
    content = spaced.buffers()[2]
    is_edge = np.zeros(text_edges[-1] + 1, bool)
    is_edge[text_edges] = True
    if all(vocabulary.stops_at_words for vocabulary in vocabularies):
        is_edge[_find_word_breaks(np.frombuffer(content, np.uint8, text_edges[-1]))] = (
            True
        )
    edges = np.flatnonzero(is_edge)
    words = _build_binary_array(edges, content).dictionary_encode()
    first_words = np.searchsorted(edges, text_edges)

    per_word, faithful = zip(
        *(vocabulary.encode_words(words.dictionary) for vocabulary in vocabularies)
    )
    places = words.indices.to_numpy()
    word_counts = np.diff(first_words)
    has_ids = np.logical_and.reduceat(
        np.all(faithful, axis=0)[places], first_words[:-1]
    ) & (np.diff(text_edges) > 1)
    kept = places[np.repeat(has_ids, word_counts)]
    kept_starts = np.insert((word_counts * has_ids).cumsum(), 0, 0)
    in_turn = (ids.take(kept) for ids in per_word)
    return [
        pa.LargeListArray.from_arrays(ids.offsets.take(kept_starts), ids.flatten())
        for ids in in_turn
    ]


def concat_binary_ranges(pieces: pa.Array, starts: np.ndarray) -> pa.Array:
    """The values of a large binary array, joined from each of the `starts` to the next without copying them."""
    return _build_binary_array(_get_offsets(pieces)[starts], pieces.buffers()[2])


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or in the one that the environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _build_binary_array(edges: np.ndarray, content: pa.Buffer | None) -> pa.Array:
    buffers = [None, pa.py_buffer(edges), content or pa.py_buffer(b"")]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def _find_word_breaks(raw: np.ndarray) -> np.ndarray:
    """The places of the lone spaces that surely follow a visible character.

    In UTF-8, all white space beyond ASCII, and the space mark, start with the byte C2 or with E1 to E3.
    """
    places = (
        np.flatnonzero((raw[3:-1] == 0x20) & (raw[2:-2] > 0x20) & (raw[4:] > 0x20)) + 3
    )
    third_last = raw[places - 3]
    return places[
        (raw[places - 2] != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))
    ]


def _load_byte_level_bpe(description: str) -> Vocabulary:
    # A task has one core, so the tokenizer must start no threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(description)
    settings = json.loads(description)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Its own cache of words would outlive it, and so pile up in a worker that runs many tasks.
    tokenizer.model._resize_cache(0)

    hidden = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256))
    entries = settings["model"]["vocab"].items()
    spellings = {
        number: entry.translate(hidden).encode("latin-1", "replace")
        for entry, number in entries
    }
    spellings |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    splitter = settings["pre_tokenizer"] or {}
    return Vocabulary(
        pa.array(
            [spellings.get(number, b"") for number in range(max(spellings) + 1)],
            pa.large_binary(),
        ),
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and settings["normalizer"] is None
        and all(token["special"] for token in settings["added_tokens"]),
    )


def _load_sentencepiece(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    spellings = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(number)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for number, piece in enumerate(pieces)
    ]
    # Most models put the space in front themselves.
    own_spaces = int(processor.encode("a", out_type=str)[0].startswith(SPACE_MARKER))
    return Vocabulary(
        pa.array(spellings, pa.large_binary()),
        lambda texts: processor.encode(
            [text[own_spaces:] for text in texts], num_threads=1
        ),
        not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces),
    )
