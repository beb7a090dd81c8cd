"""Word- and byte-level text helpers for Spark columns and Arrow batches. Null text is treated as empty."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract_all, size

from viewlake.llm.support.arrays import mix64, iter_chunk_bounds

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum word size that fits in a 128-bit key along with its length byte.
KEY_BYTES = 15

_CHUNK_BYTES = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def words(text: Column | str = "text") -> Column:
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    return size(words(text)).cast("long")


def flatten(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets delimiting its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into an Arrow binary array, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window starting at each position as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    return np.ndarray(len(data) + 9, dtype=dtype, buffer=padded, strides=(1,))


def keep_leading_bytes(values: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Zero all but the first ``counts`` bytes of each value from ``sliding_uint64``."""
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
    return values & masks[np.clip(counts, 0, 8)]


def window_fits(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where ``window_size`` items fit before the next offset."""
    sizes = np.diff(offsets)
    num_windows = np.maximum(sizes - window_size + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.stack([num_windows, sizes - num_windows], axis=1).ravel(),
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_bounds(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in ``in_word``, splitting runs at ``offsets``."""
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word into two integers: its first eight bytes, and the next seven plus its length (capped at 16)."""
    windows = sliding_uint64(data)
    sizes = np.minimum(ends - starts, KEY_BYTES + 1)
    tails = keep_leading_bytes(windows[starts + 8], np.minimum(sizes, KEY_BYTES) - 8)
    return keep_leading_bytes(windows[starts], sizes), tails | (
        sizes.astype(np.uint64) << 56
    )


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two halves of a 128-bit hash of each word. Words of up to ``KEY_BYTES`` bytes never collide."""
    heads, tails = word_keys(data, starts, ends)
    long_idx = np.flatnonzero(ends - starts > KEY_BYTES)
    raw = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(raw[lo:hi])
        for lo, hi in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    heads[long_idx], tails[long_idx] = (
        np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2).T
    )
    first_half = mix64(heads + mix64(tails))
    return first_half, mix64(tails + first_half)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about 1 MB of whole texts to bound the size of intermediate arrays."""
    return (
        slice(*bounds) for bounds in iter_chunk_bounds(flatten(texts)[1], _CHUNK_BYTES)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a chunk of UTF-8 encoded texts and returns one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(encode_utf8(text))
