import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    get_physical_plan,
    rows,
)
from txnrisk.operators import ordered
from txnrisk.operators.quantiles import exact_quantiles


def make_skewed_rows(count=400):
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"k{row_id % 11}"]),
            "at": rng.randrange(40),
            "value": rng.randrange(-9, 99),
        }
        for row_id in range(count)
    ]


def test_window_measures_match_brute_force(spark, either_slicing):
    records = make_skewed_rows()
    df = make_df(spark, records, "id bigint, key string, at bigint, value bigint")
    measures = {
        "total": ordered.sum_before("value"),
        "aged": ordered.sum_before("value", age=3),
        "ancient": ordered.sum_before("value", age=25),
        "highest": ordered.max_before("value"),
        "lowest": ordered.min_before("value"),
        "last": ordered.lag_value("value"),
        "next": ordered.lead_value("value"),
    }
    expected = []
    for row in records:
        group = sorted(
            (other for other in records if other["key"] == row["key"]),
            key=lambda r: (r["at"], r["id"]),
        )
        index = group.index(row)
        preceding = [r["value"] for r in group[:index]]
        following = [r["value"] for r in group[index + 1 :]]
        expected.append(
            row
            | {
                "total": sum(preceding),
                "aged": sum(r["value"] for r in group if r["at"] + 3 <= row["at"]),
                "ancient": sum(r["value"] for r in group if r["at"] + 25 <= row["at"]),
                "highest": max(preceding, default=None),
                "lowest": min(preceding, default=None),
                "last": preceding[-1] if preceding else None,
                "next": following[0] if following else None,
            }
        )
    assert_same_rows(
        ordered.with_window_measures(
            df, ordered.plan_slices(df, ["key"], ["at", "id"]), measures
        ),
        expected,
    )


def test_skewed_key_is_sliced_evenly_despite_tied_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(3_000_000).select("id", key.alias("key"), lit(0).alias("at"))
    slice_plan = ordered.plan_slices(df, ["key"], ["at", "id"])
    max_slice_rows = (
        slice_plan.with_slice(df, "slice")
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 2 * ordered.DEFAULT_SLICE_ROWS
    assert df.filter(slice_plan.is_cut()).select("key").distinct().collect() == [(-1,)]


@pytest.mark.parametrize("count", [0, 1, 5, 400])
def test_global_row_numbers_have_no_gaps(spark, count):
    records = make_skewed_rows(count)
    numbered_df = ordered.with_global_row_number(
        make_df(spark, records, "id bigint, at bigint"), "place", ["at", "id"]
    )
    sorted_records = sorted(records, key=lambda row: (row["at"], row["id"]))
    assert_same_rows(
        numbered_df,
        [
            {"id": row["id"], "place": row_number}
            for row_number, row in enumerate(sorted_records, 1)
        ],
    )


def test_global_row_number_shuffles_only_slice_totals_to_single_partition(spark):
    plan_lines = get_physical_plan(
        ordered.with_global_row_number(spark.range(5000), "place", ["id"])
    ).splitlines()
    shuffle_inputs = [
        child for parent, child in pairwise(plan_lines) if "SinglePartition" in parent
    ]
    assert (
        len(shuffle_inputs) == 1 and "HashAggregate(keys=[_slice" in shuffle_inputs[0]
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    deduplicated_df = ordered.first_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"]
    )
    assert "Partial" in get_physical_plan(deduplicated_df)
    assert sorted(row["id"] for row in rows(deduplicated_df)) == [0, 1]


def test_exact_quantiles_match_numpy(spark, either_slicing):
    rng = np.random.default_rng(2)
    groups = {
        "wide": np.concatenate(
            [rng.normal(size=200) * 10.0 ** rng.integers(-20, 20, 200), [0.0, -0.0]]
        ),
        "crowded": 1 + rng.random(300) * 1e-7,
        "tied": rng.integers(0, 3, 101).astype(float),
        "single": np.array([4.2]),
    }
    levels = [
        Fraction(0),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction("0.999"),
        Fraction(1),
    ]
    df = make_df(
        spark,
        [{"name": name, "x": x} for name, values in groups.items() for x in values],
        "name string, x double",
    )
    actual = collect_by_key(exact_quantiles(df, ["name"], "x", levels), "name")
    for name, values in groups.items():
        assert actual[name]["size"] == len(values)
        assert actual[name]["quantiles"] == pytest.approx(
            np.quantile(values, [float(q) for q in levels]), rel=1e-11, abs=0
        )
