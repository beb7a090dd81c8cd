"""Remove long repeated byte strings using a suffix array (Lee et al., 2022).

Suffixes with a common prefix are adjacent when sorted, so a 200-byte string repeats if and only if
its suffix shares a prefix of that length with an adjacent suffix (see ``suffix_sort``).

Sorting takes dozens of bytes per suffix, so the input is first reduced losslessly (see
``repeat_candidates``). Text that cannot contain a repeat is filtered out, and the rest is split into
passages. Duplicate passages would simply sort next to each other, so they are counted instead, and
one copy is sorted only if it could share a window with a passage that occurs once.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from viewlake.llm.repeat_candidates import (
    extract_candidate_passages,
    filter_passages_to_sort,
)
from viewlake.llm.suffix_sort import SuffixSorter
from viewlake.llm.support.frames import nest_input_columns, restore_input_columns
from viewlake.llm.support.texts import encode_utf8
from viewlake.operators.joins import skew_aware_join
from viewlake.storage import Snapshot, materialize

REPEAT_BYTES = 200

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = REPEAT_BYTES, **sort_options: float
) -> DataFrame:
    """Remove every byte of the UTF-8 ``text`` covered by a string of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matching uses
    the original input and never spans a document boundary. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (the maximal removed runs as ``start`` and ``end``) and ``kept_bytes``, which is binary because a run
    may end mid-character. ``sort_options`` are passed to ``SuffixSorter`` and affect only performance.

    A null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats.
    """
    nested_docs = nest_input_columns(
        docs, col("doc_id").cast("long").alias("doc_id"), encode_utf8().alias("text")
    )
    repeat_starts = _find_repeat_starts(nested_docs.drop("row"), length, sort_options)
    text = encode_utf8("row.text")
    docs_with_runs = skew_aware_join(
        nested_docs.select("row", "doc_id", xxhash64(text).alias("text_hash")),
        repeat_starts,
        _TEXT_KEY_COLUMNS,
        "left",
    )

    def remove_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), text_runs.as_py() or [], length)
                for text, text_runs in zip(texts, runs)
            ],
            _REMOVAL_RESULT_TYPE,
        )

    remove_repeats_udf = arrow_udf(
        remove_repeats, "spans array<struct<start: long, end: long>>, kept binary"
    )
    n_bytes = octet_length(text).cast("long")
    return restore_input_columns(
        docs_with_runs.select("row", remove_repeats_udf(text, "runs").alias("cut")),
        n_bytes=n_bytes,
        n_removed=n_bytes - octet_length("cut.kept"),
        removed_spans="cut.spans",
        kept_bytes="cut.kept",
    )


def _find_repeat_starts(
    texts: DataFrame, length: int, sort_options: dict[str, float]
) -> DataFrame:
    """For each text containing a repeat, return the sorted ``runs`` of positions where a repeated string starts."""
    key = unhex(sha2("data", 256))
    window_count = octet_length("data") - length + 1
    with Snapshot(
        extract_candidate_passages(texts, length).withColumn("key", key)
    ) as passages:
        occurrences = Snapshot(
            passages.select(
                *_TEXT_KEY_COLUMNS,
                col("start").alias("origin"),
                "key",
                window_count.alias("windows")
            )
        )
        passage_counts = Snapshot(passages.groupBy("key", "data").count())
    with passage_counts, Snapshot(
        filter_passages_to_sort(passage_counts.rows, length)
    ) as passages_to_sort:
        sorter = SuffixSorter(passages_to_sort, length, **sort_options)
    with occurrences, sorter, sorter.ties() as ties:
        duplicates = (
            occurrences.rows.groupBy("key", "windows").count().filter(col("count") > 1)
        )
        runs = ties.join(duplicates, "key", "left_anti").union(
            duplicates.select("key", lit(0), "windows")
        )
        run = struct(
            *[(col("origin") + col(bound)).alias(bound) for bound in ("start", "end")]
        )
        by_text = skew_aware_join(occurrences.rows, runs, ["key"]).groupBy(
            *_TEXT_KEY_COLUMNS
        )
        return materialize(by_text.agg(sort_array(collect_set(run)).alias("runs")))


def _remove_spans(text: bytes, runs: list[dict[str, int]], length: int) -> dict:
    spans = []
    for run in runs:
        if not spans or spans[-1]["end"] < run["start"]:
            spans.append({"start": run["start"]})
        spans[-1]["end"] = run["end"] + length - 1
    bounds = [0, *[bound for span in spans for bound in span.values()], len(text)]
    return {
        "spans": spans,
        "kept": b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ),
    }
