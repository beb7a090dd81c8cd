"""Remove repeated word windows, using a count-min sketch as a prefilter.

Most windows in a corpus occur once, and grouping them all would shuffle several times the text size.
The first pass therefore merges per-block count-min sketches, at about four bytes per window. A sketch
never underestimates, so a window with an estimate of one is guaranteed unique. The second pass groups
only the remaining candidates by 128-bit fingerprints of their words, and the third removes the duplicates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from viewlake.llm.count_min import BlockSketch, CountMin
from viewlake.llm.support.arrays import mix64, lengths_to_offsets
from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.packets import (
    PACKET_SCHEMA,
    DuplicateKeyDetector,
    estimate_row_bytes,
    assign_blocks,
    cogroup_with_replies,
)
from viewlake.llm.support.texts import (
    WHITESPACE_PATTERN,
    flatten,
    is_whitespace,
    to_binary_array,
    word_bounds,
    word_count,
    word_hashes,
)
from viewlake.storage import materialize

WINDOW_WORDS = 35

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    false_positive_rate: float = 0.02,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window`` words that occurs more than once.

    All occurrences are removed, including those within one document, and matching uses the original
    input. Adds ``n_words``, ``n_removed`` and ``removed_spans``, the maximal runs of removed words as
    zero-based ``start`` and ``end``. Words are removed with their trailing whitespace; the rest is unchanged.

    A null text has no words and stays null. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats. The prefilter's ``false_positive_rate`` and ``block_bytes``
    affect only performance.
    """
    window_count = greatest(word_count() - window + 1, lit(0))
    total_bytes, total_windows = docs.agg(
        F.sum(estimate_row_bytes()), F.sum(window_count)
    ).first()
    count_min = CountMin.for_items(total_windows or 0, false_positive_rate)
    n_shards = DuplicateKeyDetector.shards_for(total_windows or 0)
    nested_docs = nest_input_columns(docs, "doc_id", "text", without="text")
    blocks, duplicates = assign_blocks(nested_docs, total_bytes or 0, block_bytes)
    blocks = blocks.select("block", "row", "text")
    row_type = to_arrow_type(blocks.schema["row"].dataType)

    def build_sketch(block: pa.Table) -> pa.Table:
        return BlockSketch(count_min, _WordWindows(block, window).hashes).packets(
            block["block"][0].as_py()
        )

    def emit_candidates(block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        _, detector = _WordWindows(block, window).suspects(
            count_min, merged_sketch, n_shards
        )
        return detector.packets(block["block"][0].as_py())

    def remove_repeats(block: pa.Table, replies: pa.Table) -> pa.Table:
        windows = _WordWindows(block, window)
        is_exact = pc.field("is_exact")
        candidate_starts, detector = windows.suspects(
            count_min, replies.filter(~is_exact), n_shards
        )
        repeat_starts = candidate_starts[detector.repeated(replies.filter(is_exact))]
        # Drop the placeholders for duplicates that are handled separately; their row struct is null.
        result = pa.table({"row": block["row"], **windows.cut(repeat_starts)}).filter(
            block["row"].is_valid()
        )
        # Input timestamps are tagged with the session time zone, but output timestamps must be tagged as UTC.
        return result.set_column(0, "row", result["row"].cast(row_type))

    merged_sketch = materialize(
        count_min.merge(
            blocks.groupBy("block").applyInArrow(build_sketch, PACKET_SCHEMA)
        )
    )
    exact_replies = DuplicateKeyDetector.reply(
        cogroup_with_replies(blocks, merged_sketch, emit_candidates, PACKET_SCHEMA)
    )
    replies = merged_sketch.withColumn("is_exact", lit(False)).union(
        exact_replies.withColumn("is_exact", lit(True))
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    cleaned = cogroup_with_replies(
        blocks,
        replies,
        remove_repeats,
        StructType([blocks.schema["row"], *result_schema]),
    )
    return restore_input_columns(
        cleaned.unionByName(_clear_duplicate_texts(duplicates, window)),
        **{name: name for name in result_schema.names},
    )


def _clear_duplicate_texts(duplicates: DataFrame, window: int) -> DataFrame:
    """Return the results for exact duplicate texts, removing all words unless the text is shorter than one window."""
    n_words = col("n_words")
    has_full_window = n_words >= window
    span = struct(lit(0).cast("long").alias("start"), n_words.alias("end"))
    return duplicates.select("row", "text", word_count().alias("n_words")).withColumns(
        {
            "text": when(
                has_full_window, regexp_extract("text", f"^{WHITESPACE_PATTERN}*", 0)
            ).otherwise(col("text")),
            "n_removed": when(has_full_window, n_words).otherwise(0),
            "removed_spans": array_compact(array(when(has_full_window, span))),
        }
    )


class _WordWindows:
    """The words in a block's texts, and fingerprints of the windows that do not cross a text boundary."""

    def __init__(self, block: pa.Table, window: int):
        self._window, self._texts = window, block["text"]
        self._data, self._offsets = flatten(self._texts)
        self._starts, ends = word_bounds(~is_whitespace(self._data), self._offsets)
        self._words_before = np.searchsorted(self._starts, self._offsets)

        text_ends = np.repeat(self._words_before[1:], np.diff(self._words_before))
        self._first_words = np.flatnonzero(
            np.arange(len(text_ends)) + window <= text_ends
        )
        self._word_halves = word_hashes(self._data, self._starts, ends)
        self.hashes = self._roll(self._word_halves[0])

    def suspects(
        self, count_min: CountMin, merged_sketch: pa.Table, n_shards: int
    ) -> tuple[np.ndarray, DuplicateKeyDetector]:
        """Return the starting word indices of windows that may repeat, and a duplicate detector for their fingerprints."""
        is_candidate = BlockSketch(count_min, self.hashes).estimates(merged_sketch) > 1
        fingerprints = np.stack(
            [self.hashes[is_candidate], self._roll(self._word_halves[1])[is_candidate]],
            axis=1,
        )
        return self._first_words[is_candidate], DuplicateKeyDetector(
            fingerprints.view(np.uint32).T, n_shards
        )

    def cut(self, window_starts: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Remove the windows starting at the given word indices; return the cleaned text, counts and removed spans."""
        coverage_deltas = np.zeros(len(self._starts) + 1, dtype=np.int32)
        coverage_deltas[window_starts] += 1
        coverage_deltas[window_starts + self._window] -= 1
        starts, ends = word_bounds(
            np.cumsum(coverage_deltas[:-1]) > 0, self._words_before
        )
        span_offsets = np.searchsorted(starts, self._words_before)
        row_indices = np.repeat(np.arange(len(self._texts)), np.diff(span_offsets))
        word_offsets = self._words_before[row_indices]
        spans = pa.StructArray.from_arrays(
            [starts - word_offsets, ends - word_offsets], ["start", "end"]
        )

        byte_starts = self._starts[starts]
        byte_ends = np.minimum(
            np.append(self._starts, len(self._data))[ends],
            self._offsets[row_indices + 1],
        )
        keep_mask = np.ones(len(self._data), dtype=bool)
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
            keep_mask[start:end] = False
        cleaned_texts = to_binary_array(
            self._data[keep_mask],
            self._offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        return {
            "text": pc.if_else(
                self._texts.is_valid(), cleaned_texts.view(pa.string()), None
            ),
            "n_words": np.diff(self._words_before),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }

    def _roll(self, hashes: np.ndarray) -> np.ndarray:
        """Hash each window by doubling, combining two possibly overlapping runs of words at each step."""
        width = 1
        while width < self._window:
            step = min(width, self._window - width)
            hashes = mix64(hashes[:-step] + width) + hashes[step:]
            width = width + step
        return hashes[self._first_words]
