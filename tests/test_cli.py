"""End-to-end CLI tests that run commands in sequence against one workspace, as an operator would."""

import csv
import json
from pathlib import Path

import pytest

from tests.payments import make_label_payload, make_message
from tests.support import make_df, collect_by_key, run_sql
from txnrisk.cli import main
from txnrisk.errors import SettingsError
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.settings import DEFAULT_SETTINGS, apply_overrides, utc
from txnrisk.sources import topics
from txnrisk.sources.tables import read_table

TINY_TRAINING_CONFIG = """
[training]
forest_trees = 5
forest_depth = 4
boosting_rounds = 2
search_trials = 1
search_rounds = [2, 3]
"""


@pytest.fixture
def run(spark, workspace, capsys):
    def run_command(*args, code=0):
        assert main([*map(str, args), "--workspace", workspace.root]) == code
        captured = capsys.readouterr()
        return captured.err if code else json.loads(captured.out)

    return run_command


@pytest.fixture
def raw_folder(data_dir, tmp_path):
    """Write the source files and manifest to disk and return the CLI options that point to them."""
    raw_dir = tmp_path / "raw"
    manifest = run_sql(data_dir, "FROM source_manifest")
    raw_dir.mkdir()
    for source_file in run_sql(data_dir, "FROM source_files").to_pylist():
        Path(raw_dir, source_file["file_name"]).write_bytes(
            source_file["file_text"].encode()
        )
    with open(tmp_path / "manifest.csv", "w", newline="") as manifest_file:
        csv.writer(manifest_file).writerows(
            [manifest.column_names, *(row.values() for row in manifest.to_pylist())]
        )
    return "--files", raw_dir, "--manifest", tmp_path / "manifest.csv"


def test_validate_writes_report_before_failing(run, raw_folder, workspace):
    assert "failed checks" in run("validate", *raw_folder, code=1)
    assert json.loads(Path(workspace.report("validation.json")).read_text())["failures"]
    assert "failed checks" in run("bootstrap", *raw_folder, "--strict", code=1)
    assert not Path(workspace.transactions).exists()


def test_end_to_end_from_raw_files_to_streaming_decisions(
    spark, run, raw_folder, workspace, tmp_path
):
    Path(tmp_path, "tiny.toml").write_text(TINY_TRAINING_CONFIG)
    (version,) = {
        row["model_version"]
        for row in run("bootstrap", *raw_folder, "--settings", tmp_path / "tiny.toml")
    }
    assert run("score")["rows"] == sum(
        row["transactions"] for row in run("explore") if row["dimension"] == "hour"
    )

    broker = topics.FolderBroker(spark, workspace.topics)
    run("publish", "--earliest", 50)
    run("stream-score")
    run("stream-outbox")
    published = collect_by_key(
        broker.published().filter(
            f"topic IN ('{topics.ALERTS_TOPIC}', '{topics.PREDICTIONS_TOPIC}')"
        ),
        "message_key",
    )
    assert (
        len(published) == run("overview")["transactions"] == run("parity")["rows"] == 50
    )
    ongoing_outage_df = spark.sql(
        "SELECT timestamp_micros(0) AS started_at, CAST(NULL AS timestamp) AS ended_at"
    )
    ongoing_outage_df.write.parquet(str(tmp_path / "outages"))
    assert run("outage-impact", "--outages", tmp_path / "outages")["rows"] == 1

    label = make_message(1, make_label_payload(min(published))) | {
        "topic": topics.LABELS_TOPIC
    }
    broker.publish(
        make_df(spark, [label], f"{MESSAGE_SCHEMA}, topic string"), "one-label"
    )
    run("stream-labels")
    run("stream-metrics")
    run("publish", "--earliest", 60)
    run("stream-loop")
    assert run("overview")["transactions"] == 60
    assert [(row["model_version"], row["labels"]) for row in run("performance")] == [
        (version, 1)
    ]
    assert [
        (row["events"], row["labels"], row["changed_decisions"])
        for row in run("shadow")
    ] == [(60, 1, 0)]

    # The stream-score checkpoint predates the ten events that stream-loop has already scored.
    run("stream-score", "--history-outages", tmp_path / "outages", "--daily-cleanup")
    assert run("expire", "--clock", "2030-01-01") == {"superseded_folders": []}
    assert run("overview")["transactions"] == 60
    assert [
        row["model_version"]
        for row in run("lookup", "--ids", min(published), "unknown")
    ] == [version]
    assert (
        run("backfill")["loaded"]
        == read_table(spark, workspace.transactions).count() - 60
    )


def test_reports_on_existing_tables(run, data_dir, workspace):
    def get_table_path(name):
        return f"{data_dir}/{name}.parquet"

    transaction_args = ("--transactions", get_table_path("card_transactions"))
    bundle_args = ("--bundles", get_table_path("model_bundles"))
    delay_args = ("--label-delay-days", 3)
    since_args = ("--since", "2020-12-01")
    assert (
        run("features", *transaction_args, *delay_args)["rows"]
        > run("features", *transaction_args, *delay_args, *since_args)["rows"]
        > 0
    )
    assert "label delay of 3 days" in run(
        "features", *transaction_args, *since_args, code=1
    )
    assert len(run("explain", *bundle_args)) == 20
    assert len({row["segment_feature"] for row in run("segments", *bundle_args)}) == 4

    audit = run(
        "audit",
        "--scores",
        get_table_path("backtest_scores"),
        "--candidates",
        get_table_path("candidate_models"),
    )
    champion_report = json.loads(Path(workspace.report("champion.json")).read_text())
    assert [champion_report["selection"]] == [
        row for row in audit if row["is_champion"]
    ]

    ledger_args = (
        "--prediction-ledger",
        get_table_path("prediction_ledger"),
        "--label-ledger",
        get_table_path("label_ledger"),
    )
    signals = run("retraining", *bundle_args, *ledger_args)
    requests = [
        json.loads(path.read_text())
        for path in Path(workspace.report("retraining_requests")).glob("*.json")
    ]
    assert signals and sorted(
        request["evidence"]["observed_value"] for request in requests
    ) == sorted(signal["observed_value"] for signal in signals)


def test_missing_input_exits_with_error_message(run):
    assert "no bundles" in run("stream-score", code=1)
    assert "no features" in run("drift", code=1)


def test_settings_overrides_are_deep_merged_and_validated():
    settings = apply_overrides(
        DEFAULT_SETTINGS, {"splits": {"end": "2022-01-01"}, "costs": {"review_cost": 9}}
    )
    assert (settings.splits.end, settings.splits.test, settings.costs.review_cost) == (
        utc("2022-01-01"),
        DEFAULT_SETTINGS.splits.test,
        9,
    )
    for invalid_overrides in (
        {"cost": {}},
        {"splits": {"tune": "2018-01-01"}},
        {"thresholds": {"review": 0.8}},
        {"label_delay_days": -1},
    ):
        with pytest.raises(SettingsError):
            apply_overrides(DEFAULT_SETTINGS, invalid_overrides)
