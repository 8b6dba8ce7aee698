"""Array helpers for the work inside tasks: bounded slices of a batch, words and their hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The text that a task works on at once. Its arrays take some tens of times as much memory.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold a single heavier item."""
    ends = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(ends):
        fitting = int(ends.searchsorted(ends[start] - weights[start] + limit, "right"))
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes each."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, limit
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """0 to ``length - 1`` for each length, end to end."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and the offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Binaries of one length as the rows of a matrix."""
    return get_bytes_and_offsets(values)[0].reshape(len(values), -1)


def normalize_texts(texts: pa.Array, keep_digits: bool = True) -> pa.Array:
    """The texts in lower case, with a space for everything but letters, marks and digits."""
    wanted = bytes.isalnum if keep_digits else bytes.isalpha
    table = np.array(
        [b if b > 127 or wanted(bytes([b])) else 32 for b in range(256)], np.uint8
    )
    # ASCII signs are frequent and go through a table; only the others need the slower pattern.
    others = r"[^\x00-\x7F\p{L}\p{M}" + (r"\p{N}]+" if keep_digits else "]+")
    lowered = pc.utf8_lower(texts.fill_null(""))
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(lowered, others, " ")
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(table.take(data))
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


class Words(NamedTuple):
    """The words of some texts, end to end, as ``indices`` into their ``distinct`` spellings."""

    distinct: pa.Array
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        pieces = lists.flatten()
        filled = pc.greater(pc.binary_length(pieces), 0)
        owners = pc.list_parent_indices(lists).filter(filled).to_numpy()
        encoded = pieces.filter(filled).dictionary_encode()
        counts = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct spelling, the same in every task."""
        spellings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.distinct_hashes().take(self.indices)
