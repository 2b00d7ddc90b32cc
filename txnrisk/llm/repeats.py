"""Exact substring deduplication: remove every long byte string that occurs more than once, using suffix arrays.

A suffix array over the whole corpus does not fit in one task, so windows (all substrings of the minimum length) are
partitioned into buckets such that equal windows share a bucket. The partition key is the window's anchor (minimizer):
its shorter substring with the smallest hash. Adjacent windows usually have the same anchor and are shuffled as one
segment. Unique anchors are filtered out before any text is shuffled, identical segments are deduplicated and counted,
and oversized buckets are repartitioned by longer anchors. A suffix array is then built per bucket, in which equal
windows are adjacent and are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
)

from txnrisk.functions.numeric import let
from txnrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    chained,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from txnrisk.llm.frames import (
    broadcast_if_fits,
    digest,
    document_key,
    limit_arrow_batch_size,
    materialize,
    text_or_empty,
)
from txnrisk.llm.suffix_array import build_suffix_arrays

# Anchor lengths as fractions of the window size. At 1.0, a bucket holds only copies of a single window.
_ANCHOR_SHARES = (0.32, 0.64, 0.88, 1.0)
_POSITION_BITS = 18
_SORT_BATCH_SIZE = 1 << 19
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 200, bucket_bytes: int = 16_384
) -> DataFrame:
    """Remove every byte of the UTF-8 `text` covered by a substring of `window` bytes that also occurs elsewhere.

    Adds `kept`, the remaining bytes, and `removed_spans`, the maximal removed spans as (start, end). All occurrences
    are removed, including overlapping ones and those within one document; matches never cross document boundaries. A
    span boundary may split a multi-byte character. Null text is treated as empty, ids may be null, and duplicate rows
    count as repeats of each other. Empty input gives empty output. `bucket_bytes` limits the amount of text per suffix
    array and does not affect the result.
    """
    data = text_or_empty().cast("binary")
    anchor_lengths = sorted(
        {max(1, round(fraction * window)) for fraction in _ANCHOR_SHARES}
    )
    texts = docs.select(document_key().alias("key"), data.alias("data"))
    with limit_arrow_batch_size(docs.sparkSession):
        spans = _find_repeated_spans(texts, window, anchor_lengths, bucket_bytes)
    # Reuse the two output column names for the join key and the spans, so that no temporary columns are needed.
    spans_by_doc = materialize(
        spans.groupBy(col("key").alias("kept")).agg(
            collect_set(struct("start", "end")).alias("removed_spans")
        )
    )

    @arrow_udf(f"data binary, spans {_SPANS_TYPE}")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            _cut(text, spans or [])
            for text, spans in zip(texts.to_pylist(), span_lists.to_pylist())
        ]
        return pa.array(
            results, pa.struct({"data": pa.binary(), "spans": span_lists.type})
        )

    joined = (
        docs.drop("removed_spans")
        .withColumn("kept", document_key())
        .join(spans_by_doc, "kept", "left")
    )
    result = joined.withColumn("kept", remove_spans(data, sort_array("removed_spans")))
    return result.selectExpr(
        "* EXCEPT (kept, removed_spans)",
        "kept.data AS kept",
        "kept.spans AS removed_spans",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Return (key, start, end) spans that together cover exactly the repeated windows of the (key, data) rows."""
    segments = materialize(
        _find_shared_anchor_segments(texts, window, anchor_lengths[0])
    )
    distinct_segments = materialize(
        segments.groupBy("anchor", "data").agg((F.count("*") > 1).alias("is_copied"))
    )
    segment_key = digest(col("data"))
    spans = distinct_segments.filter("is_copied").select(
        segment_key.alias("key"), lit(0).alias("start"), length("data").alias("end")
    )

    if len(anchor_lengths) > 1:
        bucket_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(length("data")).alias("size")
        )
        skewed_anchors = materialize(
            bucket_sizes.filter(col("size") > bucket_bytes).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            skewed_anchors = broadcast_if_fits(skewed_anchors)
            skewed_segments = materialize(
                distinct_segments.join(skewed_anchors, "anchor", "semi").select(
                    segment_key.alias("key"), "data"
                )
            )
            spans = spans.unionByName(
                _find_repeated_spans(
                    skewed_segments, window, anchor_lengths[1:], bucket_bytes
                )
            )
            distinct_segments = distinct_segments.join(skewed_anchors, "anchor", "anti")

    buckets = distinct_segments.groupBy("anchor").agg(
        collect_list("data").alias("pieces"), F.min("is_copied").alias("is_settled")
    )
    bucket_spans = buckets.filter(~col("is_settled")).mapInArrow(
        lambda batches: _search_buckets(batches, window),
        "data binary, start int, end int",
    )
    # Materialize first: Spark only splits a skewed segment's occurrences if both sides of the join are reshuffled.
    spans = materialize(
        _merged(
            spans.unionByName(
                bucket_spans.select(segment_key.alias("key"), "start", "end")
            )
        )
    )
    occurrences = segments.select(
        "key", segment_key.alias("piece"), col("start").alias("shift")
    )
    occurrence_spans = occurrences.join(
        spans.withColumnRenamed("key", "piece"), "piece"
    )
    return occurrence_spans.selectExpr(
        "key", "shift + start AS start", "shift + end AS end"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each segment's overlapping or adjacent spans before the join fans them out to every occurrence."""
    extended_span = (
        "named_struct('start', done[0].start, 'end', greatest(done[0].end, next.end))"
    )
    merged_spans = f"array_prepend(slice(done, 2, size(done)), {extended_span})"
    merge_expr = (
        f"IF(next.start <= done[0].end, {merged_spans}, array_prepend(done, next))"
    )
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return spans_by_key.selectExpr(
        "key",
        f"inline(aggregate(spans, slice(spans, 1, 1), (done, next) -> {merge_expr}))",
    )


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return (key, start, anchor, data) for each run of windows whose anchor also anchors windows elsewhere."""
    anchored_runs = texts.filter(length("data") >= window).mapInArrow(
        lambda batches: (
            _compute_batch_anchors(batch, window, anchor_length)
            for batch in batches
            if len(batch)
        ),
        "key binary, start int, end int, anchor long, salt int, is_shared boolean",
    )
    is_shared = col("is_shared") | (
        F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    shared_runs = materialize(
        anchored_runs.withColumn("is_shared", is_shared)
        .filter("is_shared")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end", "anchor"))).alias("runs"))
    )

    def extract_segment(data, run):
        return struct(
            run["start"],
            run["anchor"],
            substring(data, run["start"] + 1, run["end"] - run["start"]),
        )

    segments = let(
        col("data"),
        lambda data: transform("runs", lambda run: extract_segment(data, run)),
    )
    return texts.join(shared_runs, "key").select(
        "key", inline(segments).alias("start", "anchor", "data")
    )


def _compute_batch_anchors(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> pa.RecordBatch:
    """Return the anchored runs of a batch.

    Runs with the same anchor are already known to be shared, so all but the first are salted to avoid skew.
    """
    parts = [
        (np.full(len(runs[0]), row), *runs)
        for row, data in enumerate(batch["data"].to_pylist())
        for runs in _iter_anchored_runs(
            np.frombuffer(data, np.uint8), window, anchor_length
        )
    ]
    rows, starts, ends, anchors, is_recurring = map(np.concatenate, zip(*parts))
    _, first_indices, inverse, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    salts = np.arange(len(anchors)) - first_indices[inverse]
    int_columns = [array.astype(np.int32) for array in (starts, ends)] + [
        anchors.view(np.int64),
        salts.astype(np.int32),
    ]
    columns = [
        batch["key"].take(rows),
        *int_columns,
        is_recurring | (counts[inverse] > 1),
    ]
    return pa.record_batch(
        columns, ["key", "start", "end", "anchor", "salt", "is_shared"]
    )


def _iter_anchored_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the starts, ends and anchors of a text's runs of windows, and whether the anchor recurs within each run."""
    step = (1 << _POSITION_BITS) - window
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    for offset in range(0, len(data) - window + 1, step):
        hashes = _sliding_reduce(
            (data[offset : offset + step + window - 1] + np.uint64(1))
            * GOLDEN_RATIO_64,
            anchor_length,
            chained,
        )
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_reduce(sort_keys, window - anchor_length + 1, np.minimum)
        starts, lengths = find_runs(mark_run_starts(min_keys))
        anchors = hashes[min_keys[starts] & position_mask]
        # Periodic text repeats the same anchor every few bytes. Merge such runs, up to a bounded length.
        first_runs, run_counts = find_runs(
            mark_run_starts(anchors) | mark_run_starts(starts // window)
        )
        ends = (starts + lengths)[first_runs + run_counts - 1] + window - 1
        yield offset + starts[first_runs], offset + ends, anchors[
            first_runs
        ], run_counts > 1


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Batch buckets of similar size together, since their suffix sorts take a similar number of steps.
        buckets = sorted(
            batch["pieces"].to_pylist(), key=lambda segments: sum(map(len, segments))
        )
        sort_batch_ids = (
            np.cumsum([sum(map(len, segments)) for segments in buckets])
            // _SORT_BATCH_SIZE
        )
        for start, count in zip(*find_runs(mark_run_starts(sort_batch_ids))):
            yield _find_repeats_in_buckets(buckets[start : start + count], window)


def _find_repeats_in_buckets(buckets: list[list[bytes]], window: int) -> pa.RecordBatch:
    """Return (data, start, end) for each run of windows that occur more than once in their bucket."""
    segments = [segment for bucket in buckets for segment in bucket]
    lengths = np.array([len(segment) for segment in segments])
    data = np.frombuffer(b"".join(segments), np.uint8)
    offsets = lengths_to_offsets(lengths)
    suffixes = build_suffix_arrays(
        data, offsets[lengths_to_offsets([len(bucket) for bucket in buckets])]
    )

    is_window_start = np.zeros(len(data), bool)
    is_repeated = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], lengths - window + 1)] = True
    sorted_starts = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(data, window)
    for start in range(0, len(sorted_starts), 4096):
        chunk = sorted_starts[start : start + 4097]
        chunk_windows = windows[chunk]
        is_equal = (chunk_windows[1:] == chunk_windows[:-1]).all(axis=1)
        is_repeated[chunk[1:][is_equal]] = is_repeated[chunk[:-1][is_equal]] = True

    positions = np.flatnonzero(is_repeated)
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    run_starts, counts = find_runs(
        mark_run_starts(positions - np.arange(len(positions)))
        | mark_run_starts(segment_ids)
    )
    starts = (positions - offsets[segment_ids])[run_starts]
    spans = [starts.astype(np.int32), (starts + counts + window - 1).astype(np.int32)]
    return pa.record_batch(
        [pa.array(segments, pa.binary()).take(segment_ids[run_starts]), *spans],
        ["data", "start", "end"],
    )


def _cut(data: bytes, spans: list[dict]) -> tuple[bytes, list[dict]]:
    """Return `data` with `spans` removed, and the merged spans. `spans` must be sorted by start."""
    remaining, merged, max_end = [], [], 0
    for span in spans:
        if not merged or span["start"] > max_end:
            remaining.append(data[max_end : span["start"]])
            merged.append(span)
        max_end = merged[-1]["end"] = max(max_end, span["end"])
    return b"".join([*remaining, data[max_end:]]), merged
