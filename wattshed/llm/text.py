"""Vectorized tokenization and hashing of text batches, with no per-token Python loop.

Null texts are treated as empty strings throughout.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh64_intdigest

# Texts are processed in slices of roughly this size to bound worker memory.
SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"
N_SHAPES = 2048
_GAP, _LETTER, _SYMBOL = 0, 1, 2


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


_IS_WHITESPACE = make_byte_mask(WHITESPACE)
_IS_PUNCTUATION = make_byte_mask(b".,;:!?")


@dataclass(frozen=True)
class Tokens:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Token `i` is `distinct[index[i]]` and starts at byte offset `starts[i]` in the batch. Text `t`
    consists of the tokens from `bounds[t]` up to, but excluding, `bounds[t + 1]`.
    """

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def strings(self) -> pa.Array:
        """The distinct tokens as strings."""
        return self.distinct.cast(pa.large_string())

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self.index)) - np.repeat(self.bounds[:-1], self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return segment_sums(values, self.bounds)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the tokens selected by `mask` into one space-separated string per text."""
        selected = self.strings.take(self.index[mask])
        by_text = pa.LargeListArray.from_arrays(
            sizes_to_bounds(mask)[self.bounds], selected
        )
        return pc.binary_join(by_text, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )

    def spans_per_text(self, span_starts: np.ndarray, **fields: np.ndarray) -> pa.Array:
        """Group spans by text from sorted first-token indices; `start` is relative to the text."""
        columns = {"start": self.position[span_starts], **fields}
        spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return pa.ListArray.from_arrays(
            np.searchsorted(span_starts, self.bounds), spans
        )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments covering `values`; empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a mask of length `size` that is true inside the given ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return one or more slices of roughly `max_bytes` each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of each batch's `text` column."""
    return (batch[chunk] for batch in batches for chunk in slices(batch["text"]))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 bytes."""
    return docs.select("doc_id", make_valid_utf8("text").alias("text"))


def id_column_ddl(docs: DataFrame) -> str:
    """Return the DDL definition of `doc_id` for use in an output schema."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func(texts, *other_columns)` one slice at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns)) for chunk in slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    return arrow_udf(apply_in_slices, return_type)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap bytes and offsets in a binary array; the zero-copy inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_at_boundaries(
    data: np.ndarray,
    bounds: np.ndarray,
    is_boundary: np.ndarray,
    is_gap: np.ndarray | None = None,
) -> Tokens:
    """Split texts between the adjacent bytes marked by `is_boundary`, dropping `is_gap` tokens."""
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_boundary
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start)
    tokens = to_binary_array(data, offsets)
    starts = offsets[:-1]
    if is_gap is not None:
        non_gap_indices = np.flatnonzero(~is_gap[starts])
        tokens = tokens.take(non_gap_indices)
        starts = starts[non_gap_indices]
    encoded = tokens.dictionary_encode()
    index = encoded.indices.to_numpy().astype(np.intp)
    return Tokens(encoded.dictionary, index, starts, np.searchsorted(starts, bounds))


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace."""
    data, bounds = to_byte_buffer(texts)
    is_gap = _IS_WHITESPACE.take(data)
    return split_at_boundaries(data, bounds, is_gap[1:] != is_gap[:-1], is_gap)


def split_words(texts: pa.Array, keep_symbols: bool = False) -> Tokens:
    """Tokenize into runs of letters and digits in any script and, optionally, runs of symbols."""
    data, bounds = to_byte_buffer(texts)
    classes = _ASCII_CHAR_CLASSES.take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    utf8_bytes = data[non_ascii]
    code_points = np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, index = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct)[index][
        np.cumsum(utf8_bytes >= 0xC0) - 1
    ]
    is_gap = classes == _GAP if keep_symbols else classes != _LETTER
    return split_at_boundaries(data, bounds, classes[1:] != classes[:-1], is_gap)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    by_category = {"L": _LETTER, "M": _LETTER, "N": _LETTER, "P": _SYMBOL, "S": _SYMBOL}
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in code_points
    )
    return np.array(
        [by_category.get(category, _GAP) for category in categories], np.uint8
    )


_ASCII_CHAR_CLASSES = _classify_code_points(np.arange(0x80))


def word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's case, character types and trailing symbol as a code below `N_SHAPES`."""
    data, bounds = to_byte_buffer(words)
    last_byte = data[bounds[1:] - 1]
    ends_in_symbol = _ASCII_CHAR_CLASSES.take(last_byte, mode="clip") == _SYMBOL
    shapes = np.where(_IS_PUNCTUATION[last_byte], last_byte, ends_in_symbol).astype(
        np.int32
    )
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    )
    for predicate in predicates:
        shapes = 2 * shapes + predicate(words).to_numpy(zero_copy_only=False)
    return shapes


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer columns into one 64-bit hash per row; column order matters."""
    # Both constants come from the SplitMix64 generator.
    hashes = np.full(len(first), 0x9E3779B97F4A7C15, np.uint64)
    for column in (first, *others):
        hashes += np.asarray(column).astype(np.uint64, copy=False)
        hashes *= 0xBF58476D1CE4E5B9
        hashes ^= hashes >> 29
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Run sort-based `np.unique`, far faster than its hash-based path on millions of integers."""
    return np.unique(values, return_counts=True)[0]


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in the sorted `keys`, and whether it was found."""
    indices = np.searchsorted(keys, queries)
    if len(keys) == 0:
        return indices, np.zeros(len(queries), bool)
    return indices, keys.take(indices, mode="clip") == queries
