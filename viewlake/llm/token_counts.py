"""Exact token counts using a two-tier map-side lookup.

A word-level tokenizer encodes each pre-token (a word or its trailing punctuation) independently, so a
text's token count is the sum of its pre-tokens' counts. Most counts come from a broadcast hash
table of frequent pre-tokens. Misses fall back to the tokenizer, behind a per-worker LRU cache.
Pre-tokens are never shuffled: the frequent ones are found by merging one fixed-size summary per task.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, spark_partition_id
from tokenizers import Tokenizer

from viewlake import storage
from viewlake.llm.support.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    sort_rows,
)
from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.texts import (
    KEY_BYTES,
    flatten,
    iter_text_chunks,
    is_whitespace,
    map_texts,
    encode_utf8,
    word_bounds,
    word_keys,
)

_MAX_CACHED_BYTES = 64
_MERGE_FAN_IN = 8
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_SPLIT_PROBE = (
    "  It's 4.2\tdegrees,\r\n\n résumé: e.g. \u0301x \x0b(very)  warm?! \x0c".encode()
)


class LengthTable(NamedTuple):
    """An open-addressing hash table mapping short pre-tokens to their token counts, using 17 bytes per slot.

    Keys store the full pre-token, so hash collisions cannot cause false matches.
    """

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, pre_tokens: list[bytes], count_fn: Callable[[bytes], int]
    ) -> "LengthTable":
        capacity = 2 << len(pre_tokens).bit_length()
        table = cls(
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.uint64),
            np.zeros(capacity, np.int8),
        )
        data, offsets = flatten(pa.array(pre_tokens, pa.binary()))
        heads, tails = word_keys(data, offsets[:-1], offsets[1:])
        for pre_token, head, tail, slot in zip(
            pre_tokens, heads, tails, table._slots(heads, tails).tolist()
        ):
            while table.tails[slot]:
                slot = (slot + 1) % capacity
            table.heads[slot], table.tails[slot], table.lengths[slot] = (
                head,
                tail,
                count_fn(pre_token),
            )
        return table

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token ``data[start:end]``, or -1 if it is not in the table."""
        heads, tails = word_keys(data, starts, ends)
        lengths = np.full(len(heads), -1)
        pending = np.arange(len(heads))
        slots = self._slots(heads, tails)
        while len(pending):
            stored_tails = self.tails[slots]
            is_match = (stored_tails == tails[pending]) & (
                self.heads[slots] == heads[pending]
            )
            lengths[pending[is_match]] = self.lengths[slots[is_match]]
            is_collision = ~is_match & (stored_tails != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.tails)
        return lengths

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (mix64(heads + tails * GOLDEN_GAMMA) & (len(self.tails) - 1)).view(
            np.int64
        )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a local tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"file://{os.path.abspath(os.path.join(folder or os.environ['TOKENIZER_DIR'], name))}"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 2_048,
    table_entries: int = 100_000,
    cache_entries: int = 500_000,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, which flags texts with more than ``limit`` tokens.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens,
    truncation or padding. Null text is treated as empty, and each row is counted independently.
    Tokenizers that preserve whitespace or merge words with trailing punctuation raise ``ValueError``.

    The lookup table holds the ``table_entries`` most frequent pre-tokens found in an initial pass over all texts,
    and each worker caches up to ``cache_entries`` others. Both settings bound memory and do not affect counts.
    """
    tokenizer_json = storage.read_text(docs.sparkSession, tokenizer_file)
    if tokenizer_json is None:
        raise FileNotFoundError(tokenizer_file)
    count_fn = _make_token_counter(tokenizer_json)
    if _count_batch_tokens(
        pa.array([_SPLIT_PROBE]), LengthTable.of([], count_fn), count_fn
    ) != count_fn(_SPLIT_PROBE):
        raise ValueError(
            f"{tokenizer_file} does not split at white space and punctuation"
        )
    table = LengthTable.of(_frequent_pre_tokens(docs, table_entries), count_fn)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "table": tuple(table)}
    )

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        # Each worker deserializes a broadcast once, so a cache stored in it is reused across that worker's tasks.
        state = broadcast_state.value
        if "encode" not in state:
            state["encode"] = _with_cache(
                _make_token_counter(state["definition"]), cache_entries
            )
        return pa.array(
            _count_batch_tokens(texts, LengthTable(*state["table"]), state["encode"])
        )

    n_bytes = octet_length(encode_utf8()).cast("long")
    counted = nest_input_columns(
        docs,
        n_bytes.alias("n_bytes"),
        map_texts(count_chunk_tokens, "long").alias("n_tokens"),
    )
    return restore_input_columns(
        counted,
        n_bytes="n_bytes",
        n_tokens="n_tokens",
        over_limit=col("n_tokens") > limit,
    )


def _count_batch_tokens(
    texts: pa.Array, table: LengthTable, count_fn: Callable[[bytes], int]
) -> np.ndarray:
    data, offsets = flatten(texts)
    starts, ends = _pre_tokenize(data, offsets)
    lengths = table.look_up(data, starts, ends)
    misses = np.flatnonzero(lengths < 0)
    raw = data.tobytes()
    lengths[misses] = [
        count_fn(raw[start:end])
        for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
    ]
    return np.diff(lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)])


def _pre_tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split only between ASCII characters, where normalization has no effect. The tokenizer may split further."""
    splits = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    return word_bounds(
        ~is_whitespace(data),
        np.concatenate([offsets, splits[_IS_ALPHANUMERIC[data[splits]]] + 1]),
    )


def _make_token_counter(tokenizer_json: str) -> Callable[[bytes], int]:
    tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(tokenizer_json) | {"truncation": None, "padding": None})
    )
    return lambda text: len(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    )


def _with_cache(
    count_fn: Callable[[bytes], int], max_entries: int
) -> Callable[[bytes], int]:
    cached_count_fn = lru_cache(max_entries)(count_fn)
    return lambda text: (
        cached_count_fn(text) if len(text) <= _MAX_CACHED_BYTES else count_fn(text)
    )


def _frequent_pre_tokens(docs: DataFrame, top_k: int) -> list[bytes]:
    """Return the approximate ``top_k`` most frequent short pre-tokens by tree-reducing per-partition summaries."""

    def merge(*summaries: np.ndarray) -> np.ndarray:
        rows = np.concatenate(summaries)
        order, bounds = sort_rows([rows[:, 0], rows[:, 1]])
        merged = rows[order[bounds[:-1]]]
        merged[:, 2] = np.diff(lengths_to_offsets(rows[order, 2])[bounds])
        return merged[np.argsort(merged[:, 2])[::-1][:top_k]]

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = np.zeros((0, 3), dtype=np.uint64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            data, offsets = flatten(texts)
            starts, ends = _pre_tokenize(data, offsets)
            keys = np.stack(
                [*word_keys(data, starts, ends), np.ones(len(starts), dtype=np.uint64)],
                axis=1,
            )
            summary = merge(summary, keys[ends - starts <= KEY_BYTES])
        yield pa.record_batch({"summary": [summary.tobytes()]})

    def merge_group(rows: pa.Table) -> pa.Table:
        summary = merge(flatten(rows["summary"])[0].view(np.uint64).reshape(-1, 3))
        return pa.table({"summary": [summary.tobytes()], "part": rows["part"][:1]})

    partition_summaries = docs.select(encode_utf8().alias("text")).mapInArrow(
        summarize_partition, "summary binary"
    )
    with storage.Snapshot(
        partition_summaries.withColumn("part", spark_partition_id())
    ) as summaries:
        (max_partition_id,) = summaries.agg(F.max("part")).first()
        while max_partition_id:
            grouped = summaries.withColumn(
                "part", floor(col("part") / _MERGE_FAN_IN)
            ).groupBy("part")
            summaries = grouped.applyInArrow(merge_group, "summary binary, part long")
            max_partition_id //= _MERGE_FAN_IN
        rows = flatten(summaries.toArrow()["summary"])[0].reshape(-1, 24)
    return [row[: row[KEY_BYTES]].tobytes() for row in rows]
