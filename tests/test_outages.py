from datetime import UTC, datetime, timedelta

import pytest

from tests.support import make_df, collect_by_key
from txnrisk.operators.outages import filter_received_in_outages


def at(micros):
    return (
        None
        if micros is None
        else datetime(2021, 3, 1, tzinfo=UTC) + timedelta(microseconds=micros)
    )


@pytest.mark.parametrize(
    ("periods", "merged"),
    [
        ([], []),
        ([(4, 4), (9, 7)], []),
        ([(5, 8), (1, 3), (1, 3), (2, 5), (6, 7), (9, 10)], [(1, 8), (9, 10)]),
        ([(14, 16), (12, None), (15, None), (11, 12), (-5, 1)], [(-5, 1), (11, None)]),
    ],
)
def test_returns_each_row_in_outage_once_with_merged_interval(spark, periods, merged):
    outage_records = [
        {"started_at": at(start), "ended_at": at(end)} for start, end in periods
    ]
    outages_df = make_df(
        spark, outage_records, "started_at timestamp, ended_at timestamp"
    )
    arrivals_df = make_df(
        spark,
        [{"received_at": at(micros)} for micros in range(20)],
        "received_at timestamp",
    )
    actual = collect_by_key(
        filter_received_in_outages(arrivals_df, outages_df), "received_at"
    )
    assert {
        received_at: (row["started_at"], row["ended_at"])
        for received_at, row in actual.items()
    } == {
        at(micros): (at(start), at(end))
        for start, end in merged
        for micros in range(max(start, 0), end or 20)
    }
