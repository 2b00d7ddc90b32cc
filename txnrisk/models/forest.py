"""Predictions and Shapley values for tree ensembles represented as a node table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from txnrisk.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# To compute Shapley values, every Python worker holds the whole forest in memory, at 48 bytes per node.
MAX_NODES = 8_000_000

_LEAVES_PER_BATCH = 8192
_ROWS_PER_BATCH = 256
_LEVELS_PER_STEP = 4
_SPLITS_PER_BATCH = 2048
_CELLS_PER_BATCH = 1 << 15
# A bottom-up sweep costs a few calls per split; a top-down traversal costs a few lookups per row and level.
_MIN_SWEEP_ROWS = 2048
_MAX_SWEEP_NODES_PER_TREE = 512
# Bytes of input that a worker buffers before each read of a stored forest.
_BYTES_PER_READ = 64 << 20


@dataclass(frozen=True)
class LeafBoxes:
    """Leaves with the same number of distinct features on their paths, represented as bounding boxes.

    For each leaf and feature, stores the value range and the fraction of cover that lead to the leaf.
    """

    values: np.ndarray
    inputs: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray

    def add_contributions(self, samples: np.ndarray, totals: np.ndarray) -> None:
        """Add these leaves' Shapley values to `totals` in place. Both arguments have shape (n_features, n_samples).

        A leaf's expected value is a product of one factor per feature: an in-range indicator if the feature is known,
        its cover fraction otherwise. The Shapley weights of such a product are an integral over the probability that
        each other feature is known, which Gauss-Legendre quadrature evaluates exactly. In log space, all steps are
        matrix products.
        """
        path_len = self.inputs.shape[1]
        points, weights = np.polynomial.legendre.leggauss((path_len + 1) // 2)
        p_known = (points[:, None] + 1) / 2
        cover_fractions = self.shares[:, None, :]
        outside_factor = cover_fractions * (1 - p_known)
        inside_factor = outside_factor + p_known
        log_ratios = np.log(inside_factor / outside_factor)
        log_outside = np.log(outside_factor).sum(axis=2, keepdims=True)
        scale = self.values[:, None, None] * weights[:, None] / 2
        # All out-of-range features share one coefficient of the product; in-range features get an additional term.
        base_coef = (-scale / (1 - p_known)).mT
        coefs = np.concatenate(
            [(scale * (1 - cover_fractions) / inside_factor).mT - base_coef, base_coef],
            axis=1,
        )

        step = max(
            1, _CELLS_PER_BATCH // (path_len * min(samples.shape[1], _ROWS_PER_BATCH))
        )
        for leaves in (
            slice(start, start + step) for start in range(0, len(self.values), step)
        ):
            feature_ids, inverse = np.unique(
                self.inputs[leaves].ravel(), return_inverse=True
            )
            one_hot = (inverse == np.arange(len(feature_ids))[:, None]).astype(float)
            for batch in (
                slice(start, start + _ROWS_PER_BATCH)
                for start in range(0, samples.shape[1], _ROWS_PER_BATCH)
            ):
                on_path = samples[self.inputs[leaves], batch]
                inside = (
                    (on_path > self.above[leaves, :, None])
                    & (on_path <= self.up_to[leaves, :, None])
                ).astype(float)
                terms = coefs[leaves] @ np.exp(
                    log_ratios[leaves] @ inside + log_outside[leaves]
                )
                inside *= terms[:, :-1]
                inside += terms[:, -1:]
                totals[feature_ids, batch] += one_hot @ inside.reshape(len(inverse), -1)


@dataclass(frozen=True)
class Forest:
    """Binary trees stored in flat arrays. A row goes left if its feature value is at most the threshold.

    The prediction is `offset + sum(reached leaf values) / divisor`. A leaf's child pointers refer to itself.
    """

    roots: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    divisor: float
    offset: float = 0.0

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, averaged: bool) -> Forest:
        """Build a forest from a node table.

        Requires `tree_no`, `node_no`, `input_no`, `threshold`, `left_no`, `right_no`, `cover` and `value`.
        """
        nodes = nodes.sort_values(["tree_no", "node_no"], ignore_index=True)
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])

        def get_child_indices(column: str) -> np.ndarray:
            child_numbers = (
                nodes[column].astype(float).fillna(nodes["node_no"]).astype(int)
            )
            return node_index.get_indexer(
                pd.MultiIndex.from_arrays([nodes["tree_no"], child_numbers])
            )

        roots = np.flatnonzero(nodes["node_no"] == 0)
        return cls(
            roots=roots,
            input_no=nodes["input_no"].astype(float).fillna(0).to_numpy(int),
            threshold=nodes["threshold"].to_numpy(float),
            left=get_child_indices("left_no"),
            right=get_child_indices("right_no"),
            cover=nodes["cover"].to_numpy(float),
            value=nodes["value"].to_numpy(float),
            divisor=len(roots) if averaged else 1,
        )

    def output_sql(self, columns: Sequence[str]) -> str:
        """Return the prediction as a SQL expression over one column per feature. Its size grows with the node count."""

        def subtree_to_sql(node: int) -> str:
            if self.left[node] == node:
                return f"{self.value[node].item()!r}D"
            goes_left = (
                f"{columns[self.input_no[node]]} <= {self.threshold[node].item()!r}D"
            )
            return f"CASE WHEN {goes_left} THEN {subtree_to_sql(self.left[node])} ELSE {subtree_to_sql(self.right[node])} END"

        return f"({' + '.join(map(subtree_to_sql, self.roots))}) / {self.divisor} + {self.offset!r}D"

    def output(self, features: Column) -> Column:
        """Return the prediction for a feature array column, using an Arrow UDF that handles a forest of any size."""

        @arrow_udf("double")
        def forest_output(batch: pa.Array) -> pa.Array:
            use_sweep = len(batch) >= _MIN_SWEEP_ROWS and self._suits_sweeps
            return pa.array(
                (self._sweep if use_sweep else self._descend)(_batch_to_matrix(batch))
            )

        return forest_output(features)

    def shapley_values(self, features: Column) -> Column:
        """Return each feature's exact contribution to the prediction, for a feature array column.

        An unknown feature follows both branches, weighted by cover, as in Lundberg et al.,
        "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
        """

        @arrow_udf("array<double>")
        def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            leaf_groups = None
            for batch in batches:
                samples = np.ascontiguousarray(_batch_to_matrix(batch).T)
                leaf_groups = (
                    list(self._leaves(len(samples)))
                    if leaf_groups is None
                    else leaf_groups
                )
                values = np.zeros_like(samples)
                for leaves in leaf_groups:
                    leaves.add_contributions(samples, values)
                offsets = np.arange(0, values.size + 1, len(values), np.int32)
                yield pa.ListArray.from_arrays(offsets, values.T.ravel() / self.divisor)

        return shapley_values(features)

    def expected_output(self) -> float:
        """Return the base value: the prediction with no known features.

        A row's Shapley values sum to its prediction minus this value.
        """
        nodes = np.arange(len(self.left))
        root = self.roots[np.searchsorted(self.roots, nodes, side="right") - 1]
        weighted_sum = (self.value * self.cover / self.cover[root])[
            self.left == nodes
        ].sum()
        return float(self.offset + weighted_sum / self.divisor)

    @cached_property
    def _children(self) -> np.ndarray:
        return np.column_stack([self.left, self.right])

    @cached_property
    def _suits_sweeps(self) -> bool:
        """Whether `_sweep` applies: the trees are small and no child is stored before its parent."""
        is_small = len(self.left) <= _MAX_SWEEP_NODES_PER_TREE * len(self.roots)
        return is_small and bool(
            (self._children >= np.arange(len(self.left))[:, None]).all()
        )

    def _sweep(self, samples: np.ndarray) -> np.ndarray:
        """Predict bottom-up: at each split, select the left or right subtree's leaf for all rows at once."""
        by_feature = np.ascontiguousarray(samples.T)
        total = np.zeros(len(samples))
        split_cache = {}
        for root, end in pairwise([*self.roots.tolist(), len(self.left)]):
            tree_slice = slice(root, end)
            leaf_ids = list(np.arange(end - root, dtype=np.min_scalar_type(end - root)))
            splits = zip(
                self.input_no[tree_slice].tolist(), self.threshold[tree_slice].tolist()
            )
            nodes = list(
                enumerate(zip((self._children[tree_slice] - root).tolist(), splits))
            )
            for node, ((left, right), split) in reversed(nodes):
                if left != node:
                    if split not in split_cache:
                        split_cache = (
                            {} if len(split_cache) >= _SPLITS_PER_BATCH else split_cache
                        )
                        split_cache[split] = (by_feature[split[0]] > split[1]).view(
                            np.uint8
                        )
                    leaf_ids[node] = leaf_ids[left] ^ split_cache[split] * (
                        leaf_ids[left] ^ leaf_ids[right]
                    )
                    leaf_ids[left] = leaf_ids[right] = None
            total += self.value[tree_slice].take(leaf_ids[0])
        return total / self.divisor + self.offset

    def _descend(self, samples: np.ndarray) -> np.ndarray:
        """Predict top-down, a few trees at a time, dropping finished traversals every few levels."""
        children = self._children
        row_offsets = np.arange(0, samples.size, samples.shape[1])
        total = np.zeros(len(samples))
        step = max(1, _CELLS_PER_BATCH // len(samples))
        for roots in (
            self.roots[start : start + step]
            for start in range(0, len(self.roots), step)
        ):
            nodes, offsets = roots.repeat(len(samples)), np.tile(
                row_offsets, len(roots)
            )
            leaf_ids, path_ids = nodes.copy(), np.arange(len(nodes))
            while len(nodes):
                for _ in range(_LEVELS_PER_STEP):
                    goes_right = samples.take(
                        offsets + self.input_no.take(nodes)
                    ) > self.threshold.take(nodes)
                    nodes = children.take(2 * nodes + goes_right)
                leaf_ids[path_ids], active = nodes, np.flatnonzero(
                    self.left.take(nodes) != nodes
                )
                nodes, offsets, path_ids = (
                    array.take(active) for array in (nodes, offsets, path_ids)
                )
            for values in self.value.take(leaf_ids).reshape(len(roots), -1):
                total += values
        return total / self.divisor + self.offset

    def _leaves(self, n_features: int) -> Iterator[LeafBoxes]:
        """Yield bounding boxes of the nonzero, non-root leaves, built in batches by following parent pointers."""
        nodes = np.arange(len(self.left))
        splits = nodes[self.left != nodes]
        parent = np.full(len(nodes), -1)
        parent[self.left[splits]] = parent[self.right[splits]] = splits
        nonzero = nodes[(self.left == nodes) & (self.value != 0) & (parent >= 0)]
        for leaves in (
            nonzero[start : start + _LEAVES_PER_BATCH]
            for start in range(0, len(nonzero), _LEAVES_PER_BATCH)
        ):
            lower, upper, cover_fractions = (
                np.full((len(leaves), n_features), fill)
                for fill in (-np.inf, np.inf, 1.0)
            )
            leaf_idx, current = np.arange(len(leaves)), leaves
            while len(current):
                parent_ids = parent[current]
                idx = (leaf_idx, self.input_no[parent_ids])
                is_left_child = self.left[parent_ids] == current
                lower[idx] = np.maximum(
                    lower[idx],
                    np.where(is_left_child, -np.inf, self.threshold[parent_ids]),
                )
                upper[idx] = np.minimum(
                    upper[idx],
                    np.where(is_left_child, self.threshold[parent_ids], np.inf),
                )
                cover_fractions[idx] *= self.cover[current] / self.cover[parent_ids]
                leaf_idx = leaf_idx[parent[parent_ids] >= 0]
                current = parent_ids[parent[parent_ids] >= 0]
            on_path = (lower > -np.inf) | (upper < np.inf)
            path_lens = on_path.sum(axis=1)
            for path_len in np.unique(path_lens):
                leaf_idx = np.flatnonzero(path_lens == path_len)
                idx = leaf_idx[:, None], np.nonzero(on_path[leaf_idx])[1].reshape(
                    -1, path_len
                )
                yield LeafBoxes(
                    self.value[leaves[leaf_idx]],
                    idx[1],
                    lower[idx],
                    upper[idx],
                    cover_fractions[idx],
                )


@dataclass(frozen=True)
class StoredForest:
    """An averaged ensemble stored as Parquet under `folder`, partitioned by `tree_no`, with nodes numbered from 0.

    Workers locate the folder through `SparkFiles` and load one tree at a time, so the forest need not fit in memory.
    """

    folder: str
    tree_numbers: Sequence[int]

    def output(self, features: Column) -> Column:
        """Return the prediction for a feature array column, bit-identical to `Forest.output`."""

        @arrow_udf("double")
        def stored_forest_output(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffered = []
            for batch in batches:
                buffered.append(_batch_to_matrix(batch))
                if sum(samples.nbytes for samples in buffered) >= _BYTES_PER_READ:
                    yield from self._outputs(buffered)
                    buffered = []
            if buffered:
                yield from self._outputs(buffered)

        return stored_forest_output(features)

    def _outputs(self, batches: Sequence[np.ndarray]) -> list[pa.Array]:
        totals = [np.zeros(len(samples)) for samples in batches]
        for tree in map(self._tree, self.tree_numbers):
            for total, samples in zip(totals, batches):
                total += tree._descend(samples)
        return [pa.array(total / len(self.tree_numbers)) for total in totals]

    def _tree(self, tree_no: int) -> Forest:
        partition_path = SparkFiles.get(f"{self.folder}/tree_no={tree_no}")
        nodes = pq.read_table(partition_path, partitioning=None, use_threads=False)
        order = nodes["node_no"].to_numpy().argsort(kind="stable")
        columns = "input_no", "threshold", "left_no", "right_no", "cover", "value"
        return Forest(
            np.zeros(1, int),
            *(nodes[name].to_numpy()[order] for name in columns),
            divisor=1,
        )


def _batch_to_matrix(batch: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array."""
    return batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
