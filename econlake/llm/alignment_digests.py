"""Summarize alignments as counts and a checksum, to compare runs and tokenizer versions without the full arrays."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from econlake.llm.alignment import Alignment
from econlake.llm.vocabularies import concat_binary_ranges

DIGEST_SCHEMA = (
    "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
)

# The separator after a token id: within one side of a group, at the end of the A side, and at the end of the B side.
SEPARATORS = (",", "|", ";")


def columns(alignment: Alignment) -> dict[str, pa.Array]:
    """Return each text's token and group counts, links, and the SHA-256 of its groups serialized as `1,2|7;3|8,9`.

    The checksum is an empty string for a text without tokens.
    """
    a, b = alignment
    # A token's serialized position is its own index plus the number of the other side's tokens written before it.
    a_positions = np.arange(len(a.ids)) + np.repeat(
        np.insert(b.cuts, 0, 0)[:-1], np.diff(a.cuts, prepend=0)
    )
    b_positions = np.arange(len(b.ids)) + np.repeat(a.cuts, np.diff(b.cuts, prepend=0))
    symbols = np.empty(len(a.ids) + len(b.ids), np.int32)
    symbols[a_positions], symbols[b_positions] = a.ids * len(SEPARATORS), b.ids * len(
        SEPARATORS
    )
    symbols[a_positions[a.cuts - 1]] += 1
    symbols[b_positions[b.cuts - 1]] += 2

    encoded = pa.array(symbols).dictionary_encode()
    ids, separator_indices = np.divmod(encoded.dictionary.to_numpy(), len(SEPARATORS))
    symbol_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()),
        pa.array(SEPARATORS).take(separator_indices),
        "",
    )
    serialized = concat_binary_ranges(
        symbol_strings.cast(pa.large_binary()).take(encoded.indices),
        a.starts + b.starts,
    ).to_pylist()
    return {
        "n_a": pa.array(np.diff(a.starts)),
        "n_b": pa.array(np.diff(b.starts)),
        "n_groups": pa.array(np.diff(alignment.group_starts())),
        "groups_sha256": pa.array(
            [
                hashlib.sha256(groups[:-1]).hexdigest() if groups else ""
                for groups in serialized
            ]
        ),
        "links": alignment.links(),
    }
