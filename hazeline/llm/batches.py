"""Convert Arrow text batches to NumPy arrays of words, code points and n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Derived arrays are many times larger than the text, so tasks process this many bytes at a time.
SLICE_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 32

# The odd number nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


@dataclass(frozen=True)
class Ragged:
    """A ragged numeric array in which row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray, null: int = 0) -> "Ragged":
        """Convert an Arrow list array. Null lists become empty; null elements become ``null``."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, serialized: pa.ChunkedArray, dtype: type) -> "Ragged":
        """Deserialize rows produced by ``to_bytes``."""
        rows = serialized.cast(pa.binary()).combine_chunks()
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), b"")
        values = np.frombuffer(joined[0].as_py(), dtype)
        return cls(
            values,
            lengths_to_offsets(pc.binary_length(rows).to_numpy()) // values.itemsize,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views of ``values``."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def padded(self, min_length: int) -> "Ragged":
        """Right-pad non-empty rows with zeros to at least ``min_length``."""
        pad_lengths = np.where(
            self.lengths > 0, np.maximum(min_length - self.lengths, 0), 0
        )
        values = np.insert(self.values, np.repeat(self.offsets[1:], pad_lengths), 0)
        return Ragged(values, lengths_to_offsets(self.lengths + pad_lengths))

    def ngrams(self, ngram_size: int, seed: int = 0) -> "Ragged":
        """Compute a 64-bit hash of every n-gram within each row."""
        count = max(len(self.values) - ngram_size + 1, 0)
        hashes = np.full(count, seed, np.uint64) * HASH_MULTIPLIER
        within_row = np.ones(len(self.values), bool)
        for shift in range(ngram_size):
            hashes += self.values[shift : shift + count]
            hashes *= HASH_MULTIPLIER
        for from_end in range(1, ngram_size):
            within_row[self.offsets[1:][self.lengths >= from_end] - from_end] = False
        lengths = np.maximum(self.lengths - ngram_size + 1, 0)
        return Ragged(hashes[within_row[:count]], lengths_to_offsets(lengths))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        ordered = self.with_values(self.values.copy())
        for row in ordered.rows():
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Serialize each row to a binary value, which Spark shuffles more cheaply than an array."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_lists(string_lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode lists of strings and return (indices, dictionary)."""
    encoded = string_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(string_lists.value_lengths().fill_null(0).to_numpy())
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and dictionary-encode the words. Nulls yield empty rows."""
    codes, dictionary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    return codes.where(codes.values != dictionary.index("").as_py()), dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> Ragged:
    """Compute a 64-bit hash of each word in each text."""
    codes, dictionary = words(texts)
    return codes.with_values(hash_strings(dictionary)[codes.values])


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to Unicode code points. Nulls yield empty rows."""
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    values = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return Ragged(
        values,
        lengths_to_offsets(np.fromiter(map(len, strings), np.int64, len(strings))),
    )
