"""Tests for aggregation over blocks of training rows."""

import os
import tracemalloc

import numpy as np
import pytest
from txnrisk.models.blocks import _joined, aggregate_blocks


@pytest.mark.parametrize("count", [5, 40])
def test_aggregate_blocks_merges_in_order_on_executors(spark, count):
    driver_pid = os.getpid()

    def merge(left, right):
        if os.getpid() == driver_pid:
            raise AssertionError("a partial sum reached the driver")
        return left + right

    blocks = spark.sparkContext.parallelize(range(count), count + 2)
    assert aggregate_blocks(blocks, lambda block: {"seen": [block]}, merge) == {
        "seen": list(range(count))
    }
