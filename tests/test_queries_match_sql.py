"""Tests that compare each query expressible in SQL with its reference SQL run in DuckDB."""

from pathlib import Path

import pytest

from tests.support import assert_same_table, run_queries, run_sql
from txnrisk.queries import (
    features,
    ledger,
    live,
    live_sql,
    monitoring,
)
from txnrisk.streaming.runner import BATCH_ROWS_CONF_KEY


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries(request, spark, data_dir)


def test_multi_batch_replay_matches_reference_sql(spark, data_dir):
    batch_rows = (
        spark.read.parquet(f"{data_dir}/transaction_messages.parquet").count() // 2
    )
    spark.conf.set(BATCH_ROWS_CONF_KEY, batch_rows)
    try:
        predictions_df = live.live_scoring_loop(spark, data_dir)
    finally:
        spark.conf.unset(BATCH_ROWS_CONF_KEY)
    assert (
        len({Path(file_path).parent.name for file_path in predictions_df.inputFiles()})
        == 3
    )
    assert_same_table(
        predictions_df.toArrow(), run_sql(data_dir, live_sql.PREDICTIONS_WITH_FEEDBACK)
    )
