"""Tests for the hourly and daily rollups stored alongside events in the live history."""

from collections import defaultdict

from tests.support import assert_same_rows, get_physical_plan, rows
from txnrisk.functions.clock import DAY, HOUR
from txnrisk.operators.bitemporal import WEIGHT_COLUMNS
from txnrisk.operators.live_history import (
    ALONE_IN_DAY,
    ALONE_IN_HOUR,
    SINGLE,
    to_history_marks,
    with_totals,
)


def test_rollups_are_complete_and_use_a_single_range_shuffle(spark):
    events_df = spark.range(400).selectExpr(
        "string(id) AS transaction_id",
        "string(id % 3) AS customer_id",
        "string(id % 2) AS merchant_id",
        "timestamp_seconds((id DIV 4) * (id DIV 4) * 900 - 90000) AS event_timestamp",
        "id * 1.001D AS amount",
        "double(id) AS merchant_latitude",
        "double(-id) AS merchant_longitude",
        "id AS message_id",
        "timestamp(NULL) AS received_at",
    )
    event_rows = rows(to_history_marks(events_df).filter(f"grain = {SINGLE}"))
    rows_by_period = defaultdict(list)
    for row in sorted(event_rows, key=lambda row: row["message_id"]):
        for grain in (HOUR, DAY):
            rows_by_period[
                grain, row["kind"], row["entity_id"], row["micros"] // grain
            ].append(row)
    rollup_rows = [
        period_rows[-1]
        | {"grain": grain, "transaction_id": None, "merchant_id": None}
        | {name: sum(row[name] for row in period_rows) for name in WEIGHT_COLUMNS}
        for (grain, *_), period_rows in rows_by_period.items()
        if len(period_rows) > 1
    ]
    for (grain, *_), (row, *other_rows) in rows_by_period.items():
        if not other_rows:
            row["grain"] = max(
                row["grain"], ALONE_IN_DAY if grain == DAY else ALONE_IN_HOUR
            )
    assert {row["grain"] for row in event_rows} == {SINGLE, ALONE_IN_HOUR, ALONE_IN_DAY}
    history_df = with_totals(to_history_marks(events_df))
    plan = get_physical_plan(history_df)
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert_same_rows(history_df, event_rows + rollup_rows)
    assert_same_rows(with_totals(history_df), event_rows + rollup_rows)
