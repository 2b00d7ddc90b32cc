"""Test helpers for evaluating tree node tables against their training rows."""

from __future__ import annotations
from itertools import groupby

import numpy as np

from tests.support import rows


def get_node_membership(tree, get_feature_values, num_rows):
    """Map each node number to a boolean mask of the rows that reach that node."""
    node_masks = {0: np.ones(num_rows, bool)}
    for node in tree:
        if node["left_no"] is not None:
            goes_left = get_feature_values(node) <= node["threshold"]
            parent_mask = node_masks[node["node_no"]]
            node_masks |= {
                node["left_no"]: parent_mask & goes_left,
                node["right_no"]: parent_mask & ~goes_left,
            }
    return node_masks


def collect_trees(nodes_df):
    return [
        list(tree)
        for _, tree in groupby(
            rows(nodes_df.orderBy("tree_no", "node_no")), lambda node: node["tree_no"]
        )
    ]
