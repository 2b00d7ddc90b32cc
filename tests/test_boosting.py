"""Tests for exporting boosted trees as a node table."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import input_file_name
from tests.support import get_physical_plan, rows
from txnrisk.models.classifiers import BoostedTrees, TrainedClassifier


def test_large_booster_is_saved_in_chunks_and_not_embedded_in_plan(spark, tmp_path):
    tree_no, node_no = np.divmod(np.arange(60_000), 3)
    splits = {
        "input_no": tree_no % 7,
        "threshold": tree_no / 7,
        "left_no": 1,
        "right_no": 2,
    }
    stumps = pd.DataFrame(
        {
            "tree_no": tree_no,
            "node_no": node_no,
            **{
                name: np.where(node_no == 0, value, np.nan)
                for name, value in splits.items()
            },
            "cover": 1.0,
            "value": np.where(node_no == 0, np.nan, tree_no / 3 - node_no),
        }
    )
    model = BoostedTrees(stumps, {"rounds": 20_000}, -1.5)
    nodes_df = model.node_table(spark)
    assert "LocalTableScan" not in get_physical_plan(nodes_df)
    assert {dtype for name, dtype in nodes_df.dtypes if name.endswith("_no")} == {"int"}
    model.save(spark, str(tmp_path))
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/nodes").groupBy(input_file_name()).count()
    )
    assert max(row["count"] for row in rows(rows_per_file_df)) <= 15_000
    loaded = TrainedClassifier.load(spark, str(tmp_path))
    pd.testing.assert_frame_equal(
        loaded.nodes, stumps, check_dtype=False, check_exact=True
    )
    assert (loaded.settings, loaded.base_margin) == (model.settings, model.base_margin)
