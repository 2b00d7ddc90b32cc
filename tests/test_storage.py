from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import rows
from txnrisk import runtime
from txnrisk.errors import SettingsError, TooManyRowsError
from txnrisk.sources.files import HadoopFileSystem, is_storage_error
from txnrisk.sources.tables import AppendTable, read_table, replace_table


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).select(
        when(col("id") < 9, col("id")).otherwise(raise_error("lost")).alias("id")
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        replace_table(make_failing_df(spark), str(tmp_path))
    assert rows(read_table(spark, str(tmp_path))) == [{"id": 0}]


def test_replace_table_preserves_existing_files(spark, tmp_path):
    Path(tmp_path, "notes.txt").write_text("mine")
    old_df = replace_table(spark.range(1), str(tmp_path))
    replace_table(old_df.selectExpr("id + 1 AS id"), str(tmp_path))
    assert (rows(old_df), rows(read_table(spark, str(tmp_path)))) == (
        [{"id": 0}],
        [{"id": 1}],
    )
    assert Path(tmp_path, "notes.txt").exists()


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append("a", lambda: make_failing_df(spark))
    assert rows(table.read()) == []
    table.append("a", lambda: spark.range(1))
    assert rows(table.append("a", lambda: spark.range(5))) == [{"id": 0}]
    assert rows(spark.read.parquet(str(tmp_path))) == [{"id": 0, "part": "a"}]


def test_is_storage_error_matches_only_storage_failures(spark, tmp_path):
    Path(tmp_path, "file").write_text("not Parquet")
    cases = [
        (True, lambda: HadoopFileSystem(spark).make_folder(f"{tmp_path}/file/below")),
        (True, lambda: spark.read.parquet(f"{tmp_path}/absent")),
        (
            True,
            lambda: spark.read.schema("id int").parquet(f"{tmp_path}/file").collect(),
        ),
        (False, lambda: make_failing_df(spark).collect()),
        (
            False,
            lambda: spark._jvm.java.lang.Thread.currentThread().interrupt()
            or spark._jvm.Thread.sleep(1),
        ),
    ]
    for expected, trigger_error in cases:
        with pytest.raises((PySparkException, Py4JJavaError)) as exc_info:
            trigger_error()
        assert is_storage_error(exc_info.value) == expected


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_tables_are_broadcast_or_collected(spark):
    def has_broadcast_hint(num_rows):
        return (
            "broadcast"
            in runtime.broadcast_if_small(spark.range(num_rows))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(runtime.MAX_BROADCAST_ROWS) and not has_broadcast_hint(
        runtime.MAX_BROADCAST_ROWS + 1
    )
    with pytest.raises(TooManyRowsError):
        runtime.collect_bounded(spark.range(11), "things", 10)
