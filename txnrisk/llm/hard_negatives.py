"""Hard negative mining: find rows with a different label that score close to, but below, a positive.

Positives and negatives are both top-k searches within a score window. Anchors are partitioned into blocks and rows into
lanes, and each (block, lane) tile is searched by one task. The task runs threshold joins with decreasing thresholds
until a window has k rows, and then only looks for higher scores. Rows are hash-partitioned by id, so a frequent label
or a heavily duplicated vector does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from txnrisk.errors import SettingsError
from txnrisk.llm.arrays import mark_run_starts, concat_ranges, find_runs
from txnrisk.llm.frames import materialize
from txnrisk.llm.threshold_join import threshold_join
from txnrisk.llm.vectors import (
    SCORE_LIMIT,
    check_score_overflow,
    to_padded_matrix,
    quantise_embeddings,
)

# Approximate number of vector components per task, applied separately to rows and to anchors.
TILE_VALUES = 1 << 21

_ROWS_PER_INDEX = 1024
# Thresholds to try in order, as fractions of the range from a window's lower bound to its highest possible score.
_LOWER_BOUND_FACTORS = (0.8, 0.5, 0.3, 0.15, 0.0)


def quantize_embeddings(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return `vec_id`, `vector` and `label`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if their id, label or vector is null, or if a component is null or not finite.
    """
    return quantise_embeddings(
        embeddings.filter(col("label").isNotNull()), scale, "label"
    )


def mine_triples(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percents: tuple[int, int] = (50, 95),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return triples as `anchor_id`, `positive_id`, 1-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    Rows are ranked by their exact inner product with the anchor, descending, with ties broken by smallest id. An
    anchor's positives are the top `positives` rows with the same label and a different id. Each positive is paired with
    the top `negatives` rows of other labels that score between the two `percents` of its score, so a positive that
    scores below zero gets no negatives.

    Shorter vectors are zero-padded. Anchors are deduplicated by id, keeping the smallest vector; other duplicate rows
    are treated as separate rows. Extra columns are ignored, and empty input returns no rows. The job fails only if the
    score of a positive overflows a BIGINT.
    """
    if not 0 <= percents[0] < percents[1] <= 100 or min(positives, negatives) < 1:
        raise SettingsError(
            "percents must rise within 0 to 100, and at least one positive and negative are needed"
        )
    rows = materialize(
        vectors.select(
            "vec_id",
            "vector",
            col("label").cast("string"),
            is_anchor.alias("is_anchor"),
        )
    )
    anchors = (
        rows.filter("is_anchor")
        .groupBy("vec_id")
        .agg(F.min(struct("vector", "label")).alias("own"))
    )
    anchors = materialize(anchors.select("vec_id", "own.*"))
    find_top_k = partial(
        _top_k_in_windows,
        rows.drop("is_anchor"),
        _compute_grid_shape(rows, tile_values),
    )

    default_windows = array(_score_window(lit(0), lit(0), lit(SCORE_LIMIT)))
    positives_df = materialize(
        find_top_k(
            anchors.withColumn("windows", default_windows), positives, same_label=True
        )
        .select("anchor_id", "rank", "vec_id", check_score_overflow("score"))
        .toDF("anchor_id", "window", "positive_id", "positive_score")
    )
    low, high = (
        col("positive_score").cast("decimal(20, 0)") * percent / 100
        for percent in percents
    )
    window = _score_window(col("window"), ceil(low), floor(high))
    windows = positives_df.groupBy(col("anchor_id").alias("vec_id")).agg(
        collect_list(window).alias("windows")
    )
    negatives_df = find_top_k(
        anchors.join(windows, "vec_id"), negatives, same_label=False
    )
    return negatives_df.join(positives_df, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    return struct(
        window_id.alias("number"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _compute_grid_shape(rows: DataFrame, tile_values: int) -> tuple[int, int]:
    """Return the number of anchor blocks and row lanes needed to bound the tile size and use all cores."""
    size = F.size("vector") + 1
    count, row_values, anchor_values = rows.agg(
        F.count("*"), F.sum(size), F.sum(when(rows.is_anchor, size))
    ).first()
    min_lanes = min(
        rows.sparkSession.sparkContext.defaultParallelism, count // _ROWS_PER_INDEX
    )
    return math.ceil((anchor_values or 1) / tile_values), max(
        math.ceil((row_values or 1) / tile_values), min_lanes
    )


def _top_k_in_windows(
    rows: DataFrame, grid: tuple[int, int], anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return `anchor_id`, `window`, `vec_id`, `score` and `rank` of the top `k` rows in each anchor's `windows`."""
    num_blocks, num_lanes = grid

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(hash_col, pmod(F.hash("vec_id"), lit(num_buckets)))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, same_label)

    combined = assign_tiles(rows, "lane", num_lanes, "block", num_blocks).unionByName(
        assign_tiles(anchors, "block", num_blocks, "lane", num_lanes),
        allowMissingColumns=True,
    )
    tiles = combined.withColumn(
        "tile", col("block") * num_lanes + col("lane")
    ).repartitionById(num_blocks * num_lanes, "tile")
    candidates = tiles.groupBy("tile").applyInArrow(
        search, "anchor_id long, window int, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _search_tile(tile: pa.Table, k: int, same_label: bool) -> pa.Table:
    tile = tile.sort_by("vec_id").combine_chunks()
    ids = tile["vec_id"].to_numpy()
    vectors = to_padded_matrix(tile["vector"].chunk(0))
    labels = tile["label"].chunk(0).dictionary_encode().indices.to_numpy()
    window_lists = tile["windows"].chunk(0)
    anchors = window_lists.value_parent_indices().to_numpy()
    rows = np.flatnonzero(window_lists.is_null())
    window_ids, lows, highs = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )

    results = [np.zeros((3, 0), np.int64)]
    groups = (
        _iter_label_groups(labels[anchors], labels[rows])
        if same_label
        else [(np.arange(len(anchors)), slice(None))]
    )
    for windows, members in groups:
        top_k = _TopKWindows(anchors[windows], lows[windows], highs[windows], k)
        positions, top_rows, scores = top_k.fill(
            vectors, rows[members], must_differ=ids if same_label else labels
        )
        results.append([windows[positions], top_rows, scores])
    windows, top_rows, scores = np.hstack(results)
    columns = [ids[anchors[windows]], window_ids[windows], ids[top_rows], scores]
    return pa.table(columns, ["anchor_id", "window", "vec_id", "score"])


def _iter_label_groups(
    anchor_labels: np.ndarray, row_labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for label in np.intersect1d(anchor_labels, row_labels):
        yield np.flatnonzero(anchor_labels == label), np.flatnonzero(
            row_labels == label
        )


class _TopKWindows:
    """Tracks the running top `k` rows for each score window. Windows must be ordered by anchor."""

    def __init__(
        self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
    ) -> None:
        self._owners = anchors
        self._floors = lows.copy()
        self._highs = highs
        self._k = k
        self._best = np.zeros((3, 0), np.int64)

    def fill(
        self, vectors: np.ndarray, rows: np.ndarray, must_differ: np.ndarray
    ) -> np.ndarray:
        """Return the top matches as a 3 x n array of window index, row index and score.

        `rows` must be sorted by ascending id, so a later row needs a strictly higher score to replace an earlier one.
        """
        norms = np.linalg.norm(vectors[self._owners], axis=1)
        for start in range(0, len(rows), _ROWS_PER_INDEX):
            block = rows[start : start + _ROWS_PER_INDEX]
            upper_bounds = self._highs
            max_scores = np.minimum(
                self._highs, norms * np.linalg.norm(vectors[block], axis=1).max()
            )
            # After the first block, a window is either full or known to need a search of its whole range.
            for factor in _LOWER_BOUND_FACTORS[-1:] if start else _LOWER_BOUND_FACTORS:
                lower_bounds = self._floors + (
                    factor * np.maximum(max_scores - self._floors, 0)
                ).astype(np.int64)
                self._join(vectors, block, must_differ, lower_bounds, upper_bounds)
                upper_bounds = np.minimum(upper_bounds, lower_bounds - 1)
        return self._best

    def _join(
        self,
        vectors: np.ndarray,
        block: np.ndarray,
        must_differ: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> None:
        """Merge in the block's rows that score within each window's bounds. One probe serves all an anchor's windows."""
        if not len(active := np.flatnonzero(lower_bounds <= upper_bounds)):
            return
        starts, counts = find_runs(mark_run_starts(self._owners[active]))
        anchors = self._owners[active[starts]]
        candidates = [self._best]
        thresholds = np.minimum.reduceat(lower_bounds[active], starts)
        for queries, rows, scores in threshold_join(
            vectors[anchors], thresholds, vectors[block]
        ):
            repeats = counts[queries] * (
                must_differ[anchors[queries]] != must_differ[block[rows]]
            )
            windows = active[concat_ranges(starts[queries], repeats)]
            scores = scores.repeat(repeats)
            in_bounds = (scores >= lower_bounds[windows]) & (
                scores <= upper_bounds[windows]
            )
            candidates.append(
                self._ranked(
                    np.stack([windows, block[rows].repeat(repeats), scores])[
                        :, in_bounds
                    ]
                )[0]
            )
        self._best, ranks = self._ranked(np.hstack(candidates))
        full_windows, _, kth_scores = self._best[:, ranks == self._k - 1]
        self._floors[full_windows] = kth_scores + 1

    def _ranked(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = found[:, np.lexsort([found[1], -found[2], found[0]])]
        ranks = np.arange(found.shape[1]) - np.repeat(
            *find_runs(mark_run_starts(found[0]))
        )
        return found[:, ranks < self._k], ranks[ranks < self._k]
