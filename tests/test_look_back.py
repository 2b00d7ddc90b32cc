"""Tests for bitemporal lookback totals against a brute-force pairwise comparison of entries."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_physical_plan, rows
from txnrisk.operators import bitemporal

AGES = [0, 50, 700]


def make_lookback_entries(lateness: int, count: int = 600) -> pa.Table:
    rng = np.random.default_rng(lateness)
    arrival_times = np.arange(count) * 3
    is_query_only = rng.random(count) < 0.1
    weights = zip(
        bitemporal.WEIGHT_COLUMNS,
        (np.ones(count), rng.integers(1, 9999, count) * 1.0, np.zeros(count)),
    )
    return pa.table(
        {
            "kind": ["customer"] * count,
            "entity_id": rng.integers(5, size=count).astype(str),
            "asks": rng.choice([0, 1, 5, 7], count).astype(np.int32),
            "micros": arrival_times - rng.integers(lateness + 1, size=count),
            "arrived": arrival_times,
            "message_id": np.arange(count),
            "latitude": rng.random(count),
            "longitude": rng.random(count),
            **{name: pa.array(values, mask=is_query_only) for name, values in weights},
        }
    )


def assert_lookback_results(entries: pa.Table, results: list[dict]) -> None:
    records = entries.to_pylist()
    assert sorted(row["message_id"] for row in results) == [
        row["message_id"] for row in records if row["asks"]
    ]
    for result in results:
        query = records[result["message_id"]]
        earlier = [
            row
            for row in records[: query["message_id"]]
            if row["entity_id"] == query["entity_id"]
        ]
        for index, age in enumerate(AGES):
            visible = [
                row
                for row in earlier
                if row["payments"] and row["micros"] <= query["micros"] - age
            ]
            assert result[f"cents_{index}"] == (query["asks"] >> index & 1) * sum(
                row["cents"] for row in visible
            )
            if not age:
                latest = max(
                    visible,
                    key=lambda row: (row["micros"], row["arrived"]),
                    default=None,
                )
                assert result["latest"] == (
                    latest
                    and {name: latest[name] for name in bitemporal.DETAIL_COLUMNS}
                )


@pytest.mark.parametrize("lateness", [20, 5000])
def test_handles_late_entries_without_spark_sort(spark, lateness):
    totals_df = bitemporal.compute_lookback_totals(
        spark.createDataFrame(entries := make_lookback_entries(lateness)), AGES
    )
    assert_lookback_results(entries, rows(totals_df))
    assert "Sort" not in get_physical_plan(totals_df)


def test_in_order_entries_skip_range_search(monkeypatch):
    monkeypatch.setattr(
        bitemporal, "_range_totals", lambda *_: pytest.fail("ranges were searched")
    )
    entries = make_lookback_entries(lateness=0)
    bucket = entries.to_pydict() | {
        "block": [0] * len(entries),
        "turn": entries["arrived"],
        "tie": entries["message_id"],
    }
    assert_lookback_results(
        entries,
        bitemporal._compute_bucket_lookbacks(pa.table(bucket), AGES).to_pylist(),
    )
