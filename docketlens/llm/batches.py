"""Vectorized text processing within a Spark task, using size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 512 << 10
# StringCache scans all cached keys on every call, so larger slices amortize that cost.
MEMO_SLICE_BYTES = 4 << 20
_MOST_MEMO_BYTES = 32 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch can exceed this limit by one row, so leave headroom for it to fit in one cache slice.
_BATCH_BYTES = MEMO_SLICE_BYTES * 7 // 8


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MB, unless a limit is already configured.

    The JVM and Python workers both retain the off-heap buffers of their largest batch for their
    lifetime. These accumulate when an executor runs several operators in sequence.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, _BATCH_BYTES)


def make_text_udf(
    result_type: str,
    func_factory: Callable[[], ArrayFunction],
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from an array function, created once per task by ``func_factory``.

    Null texts are passed to the array function as empty strings.
    """

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for texts in slice_by_bytes(batch, slice_bytes):
                yield func(texts.cast(pa.string()).fill_null(""))
        # The worker is reused, and its next task may need memory outside the Arrow pool.
        del func
        pa.default_memory_pool().release_unused()

    return text_udf


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield texts[start:stop]
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TextParts(NamedTuple):
    """Flattened text segments. Those of text i are ``items[bounds[i] : bounds[i + 1]]``."""

    items: pa.Array
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each segment's parent text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> TextParts:
    """Split each text into words on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return TextParts(
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def split_at_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
) -> TextParts:
    """Split texts from ``utf8_bytes`` between adjacent bytes wherever ``is_boundary`` is true."""
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_boundary
    split_mask[text_offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    return TextParts(
        array_from_bytes(data, split_offsets, pa.string()),
        np.searchsorted(split_offsets, text_offsets),
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class StringCache:
    """Memoizes a vectorized function per distinct string, clearing the cache when it is full."""

    def __init__(self, func: ArrayFunction, result_type: pa.DataType):
        self._function = func
        self._nothing = pa.array([], pa.string()), pa.array([], result_type)
        self._strings, self._results = self._nothing

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._strings.nbytes + self._results.nbytes > _MOST_MEMO_BYTES:
            self._strings, self._results = self._nothing
        n_cached = len(self._strings)
        encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        self._strings = encoded.dictionary
        new_results = map(
            self._function, slice_by_bytes(self._strings[n_cached:], SLICE_BYTES)
        )
        self._results = pa.concat_arrays([self._results, *new_results])
        return self._results.take(encoded.indices[n_cached:])
