"""The command line: one subcommand per job, all working in one workspace folder."""

from __future__ import annotations

import argparse
import logging
import sys
import tomllib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.errors import RiskError, SettingsError
from txnrisk.models.bundle import Bundle, list_bundles, load_all_bundles, load_bundle
from txnrisk.operators import ledger, messages, performance, profiling
from txnrisk.plans import (
    benchmark,
    features,
    ingestion,
    live,
    monitoring,
    retraining,
    scoring,
    selection,
    training,
)
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import session_builder, repartition_if_small
from txnrisk.schemas import MANIFEST_SCHEMA
from txnrisk.settings import PROFILES, Settings, apply_overrides, utc
from txnrisk.sources import topics
from txnrisk.sources.deliveries import Delivery, FolderDelivery, TableDelivery
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.reports import records, to_json
from txnrisk.sources.tables import read_table
from txnrisk.streaming import feedback, metering, outbox, upkeep
from txnrisk.streaming.scoring import Scorer
from txnrisk.streaming.store import LiveStore

_OPTIONS: dict[str, dict[str, Any]] = {
    "files": {"required": True, "help": "folder of raw CSV files"},
    "files-in-table": {
        "action": "store_true",
        "help": "--files is a Parquet table of file_name and file_text",
    },
    "manifest": {
        "required": True,
        "help": "the sender's list of files, as Parquet or a headered .csv",
    },
    "strict": {"action": "store_true", "help": "stop if a delivery check fails"},
    "transactions": {"help": "transaction table (default: the workspace's)"},
    "features": {"help": "feature table (default: the workspace's)"},
    "bundles": {
        "help": "bundle registry, one version of it, or a bundle table (default: the workspace's)"
    },
    "label-delay-days": {"type": float, "help": "days until a label is known"},
    "since": {"type": utc, "help": "only add the transactions from this UTC time on"},
    "scores": {"required": True, "help": "table of candidate models' scores"},
    "candidates": {
        "required": True,
        "help": "table of candidate models' recorded thresholds",
    },
    "prediction-ledger": {"help": "existing prediction ledger to start from"},
    "label-ledger": {"help": "existing label ledger to start from"},
    "outbox": {"help": "existing outbox table to start from"},
    "outages": {
        "required": True,
        "help": "table of periods without history, from started_at to ended_at",
    },
    "kafka": {
        "help": "Kafka bootstrap servers (default: topic folders in the workspace)"
    },
    "events": {"help": "table of transaction messages to replay in place of the topic"},
    "labels": {"help": "table of label messages to replay in place of the topic"},
    "history": {
        "help": "folder for the history of live events (default: in the workspace)"
    },
    "history-outages": {
        "help": "table of periods, from started_at to ended_at, to score in degraded mode"
    },
    "daily-cleanup": {
        "action": "store_true",
        "help": "expire old snapshots and history as messages pass midnight UTC",
    },
    "clock": {
        "type": utc,
        "required": True,
        "help": "UTC time before which snapshots and history expire",
    },
    "ids": {"nargs": "+", "required": True, "help": "transaction ids"},
    "every": {
        "help": "keep running at this interval, such as '10 seconds' (default: drain and stop)"
    },
    "earliest": {
        "type": int,
        "help": "publish only this many transactions, from the oldest",
    },
}
_DELIVERY_OPTIONS = ("files", "files-in-table", "manifest")
_STORE_OPTIONS = ("prediction-ledger", "label-ledger", "outbox")
_STREAMING_OPTIONS = (*_STORE_OPTIONS, "kafka", "every")
_SCORER_OPTIONS = (
    "bundles",
    "history",
    "history-outages",
    "daily-cleanup",
    "events",
    *_STREAMING_OPTIONS,
)
_REPLAY_OPTIONS = {topics.TRANSACTIONS_TOPIC: "events", topics.LABELS_TOPIC: "labels"}


@dataclass(frozen=True)
class RunContext:
    """Context for one CLI invocation. Resolves inputs from the options, falling back to workspace defaults."""

    spark: SparkSession
    options: argparse.Namespace
    workspace: Workspace
    settings: Settings

    def delivery(self) -> Delivery:
        path = self.path("manifest")
        if path.endswith(".csv"):
            manifest_df = self.spark.read.csv(
                path, MANIFEST_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
            )
        else:
            manifest_df = read_table(self.spark, path)
        if self.options.files_in_table:
            return TableDelivery(self.table("files"), manifest_df)
        return FolderDelivery(self.path("files"), manifest_df)

    def path(self, name: str) -> str:
        path = getattr(self.options, name) or getattr(self.workspace, name)
        if not HadoopFileSystem(self.spark).exists(path):
            raise SettingsError(
                f"found no {name} at {path}; name another place with --{name.replace('_', '-')}"
            )
        return path

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def bundle(self) -> Bundle:
        return load_bundle(self.spark, self.path("bundles"))

    def store(self) -> LiveStore:
        return LiveStore(
            self.spark,
            self.workspace.live,
            prediction_seed=self.options.prediction_ledger,
            label_seed=self.options.label_ledger,
            outbox_seed=self.options.outbox,
            history_path=getattr(self.options, "history", None),
        )

    def broker(self) -> topics.Broker:
        if self.options.kafka:
            return topics.KafkaBroker(self.spark, self.options.kafka)
        return topics.FolderBroker(self.spark, self.workspace.topics)

    def messages(self, *topic_names: str) -> DataFrame:
        """Subscribe to the given topics, or replay them from tables if replay paths were provided."""
        replay_paths = {
            topic: getattr(self.options, _REPLAY_OPTIONS[topic])
            for topic in topic_names
        }
        if not any(replay_paths.values()):
            return self.broker().subscribe(*topic_names)
        if not all(replay_paths.values()):
            raise SettingsError("--events and --labels can only be replayed together")
        return topics.replay_message_tables(self.spark, replay_paths)

    def scorer(self) -> Scorer:
        store = self.store()
        outages_df = (
            self.table("history_outages") if self.options.history_outages else None
        )
        cleanup_schedule = upkeep.CleanupSchedule(
            store, self.settings, daily=self.options.daily_cleanup
        )
        return Scorer(
            store,
            self.broker(),
            self.bundle(),
            self.settings,
            outages_df,
            cleanup_schedule,
        )


Command = Callable[[RunContext], Any]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _summarize_output(path: str, df: DataFrame) -> dict:
    return {"table": path, "rows": df.count()}


def _await_query(query: StreamingQuery) -> dict:
    query.awaitTermination()
    return {"last_batch": query.lastProgress.batchId if query.lastProgress else None}


@_register_command("validate", *_DELIVERY_OPTIONS)
def _validate(ctx: RunContext) -> Any:
    """Check a delivery of raw files; report, then fail if any check did."""
    return records(
        ingestion.validate_delivery(
            ctx.delivery(), ctx.workspace, ctx.settings, strict=True
        )
    )


@_register_command("process", *_DELIVERY_OPTIONS)
def _process(ctx: RunContext) -> Any:
    """Turn raw files into the pseudonymized transaction table."""
    transactions_df = ingestion.process_delivery(
        ctx.delivery(), ctx.workspace, ctx.settings
    )
    return _summarize_output(ctx.workspace.transactions, transactions_df)


@_register_command("explore", "transactions")
def _explore(ctx: RunContext) -> Any:
    """Report volume and fraud rate by hour, weekday, category, state and amount."""
    return records(
        ingestion.write_eda_reports(ctx.table("transactions"), ctx.workspace)
    )


@_register_command("features", "transactions", "label-delay-days", "since")
def _features(ctx: RunContext) -> Any:
    """Build the feature table, or extend it by a new period."""
    transactions_df = ctx.table("transactions")
    since = ctx.options.since
    if since:
        return _summarize_output(
            ctx.workspace.features,
            features.extend_features(
                transactions_df, since, ctx.workspace, ctx.settings
            ),
        )
    return _summarize_output(
        ctx.workspace.features,
        features.build_features(transactions_df, ctx.workspace, ctx.settings),
    )


@_register_command("benchmark", "features")
def _benchmark(ctx: RunContext) -> Any:
    """Train and compare all models, and make the champion the current bundle."""
    return records(
        benchmark.run_benchmark(
            ctx.table("features"), ctx.workspace, ctx.settings
        ).orderBy("list_order")
    )


@_register_command("bootstrap", *_DELIVERY_OPTIONS, "strict")
def _bootstrap(ctx: RunContext) -> Any:
    """Run validate, process, features and benchmark, then score the test split."""
    scored_df = benchmark.bootstrap(
        ctx.delivery(), ctx.workspace, ctx.settings, ctx.options.strict
    )
    return records(scored_df.groupBy("model_version", "decision").count())


@_register_command("challenge", "features", "bundles")
def _train_challengers(ctx: RunContext) -> Any:
    """Train challengers to the current bundle, and request approval for the best."""
    return records(
        retraining.challenge(
            ctx.table("features"), ctx.bundle(), ctx.workspace, ctx.settings
        )
    )


@_register_command("export-trees", "features")
def _export_trees(ctx: RunContext) -> Any:
    """Fit two boosters, and publish their nodes as a table."""
    nodes_df = training.export_trees(ctx.table("features"), ctx.workspace, ctx.settings)
    return _summarize_output(ctx.workspace.model("boosted_trees"), nodes_df)


@_register_command("export-forest", "features")
def _export_forest(ctx: RunContext) -> Any:
    """Grow the forest to full depth, and publish its nodes and encoder as tables."""
    nodes_df = training.export_forest(
        ctx.table("features"), ctx.workspace, ctx.settings
    )
    return _summarize_output(ctx.workspace.model("full_forest"), nodes_df)


@_register_command("score", "features", "bundles")
def _score(ctx: RunContext) -> Any:
    """Score a feature table with the current bundle."""
    return _summarize_output(
        ctx.workspace.scores,
        scoring.score_table(ctx.table("features"), ctx.bundle(), ctx.workspace),
    )


@_register_command("explain", "features", "bundles")
def _explain(ctx: RunContext) -> Any:
    """Rank the current bundle's inputs by Shapley contribution."""
    return records(
        scoring.explain_bundle(
            ctx.table("features"), ctx.bundle(), ctx.workspace, ctx.settings
        )
    )


@_register_command("segments", "features", "bundles")
def _evaluate_segments(ctx: RunContext) -> Any:
    """Measure the current bundle by category, state, amount and time of day."""
    return records(
        scoring.report_segments(
            ctx.table("features"), ctx.bundle(), ctx.workspace, ctx.settings
        )
    )


@_register_command("frontier", "scores")
def _compute_policy_frontier(ctx: RunContext) -> Any:
    """Find each model's cheapest feasible policy per review threshold."""
    return records(
        selection.report_frontier(ctx.table("scores"), ctx.workspace, ctx.settings)
    )


@_register_command("audit", "scores", "candidates")
def _audit_champion(ctx: RunContext) -> Any:
    """Name the champion that the recorded thresholds support."""
    return records(
        selection.audit_selection(
            ctx.table("scores"), ctx.table("candidates"), ctx.workspace, ctx.settings
        )
    )


@_register_command("drift", "features")
def _report_drift(ctx: RunContext) -> Any:
    """Compare the features of the training and test periods."""
    return records(
        monitoring.report_drift(ctx.table("features"), ctx.workspace, ctx.settings)
    )


@_register_command("performance", "bundles", *_STORE_OPTIONS)
def _report_performance(ctx: RunContext) -> Any:
    """Show each served model version's quality on delayed labels."""
    predictions_df = ctx.store().predictions.read()
    bundles = list_bundles(ctx.spark, ctx.path("bundles"))
    labeled_df = performance.labeled_predictions(
        predictions_df, ctx.store().labels.read(), bundles, ctx.settings
    )
    return records(
        performance.labeled_performance(predictions_df, labeled_df, ctx.settings)
    )


@_register_command("retraining", "features", "bundles", *_STORE_OPTIONS)
def _request_retraining(ctx: RunContext) -> Any:
    """Write a retraining request for each signal that fires."""
    ledger_dfs = (ctx.store().predictions.read(), ctx.store().labels.read())
    bundles = list_bundles(ctx.spark, ctx.path("bundles"))
    return records(
        monitoring.request_retraining(
            ctx.table("features"), *ledger_dfs, bundles, ctx.workspace, ctx.settings
        )
    )


@_register_command("overview", *_STORE_OPTIONS)
def _show_overview(ctx: RunContext) -> Any:
    """Show the headline figures of the prediction ledger."""
    return records(ledger.operations_overview(ctx.store().predictions.read()))[0]


@_register_command("publish", "transactions", "earliest", "kafka")
def _publish(ctx: RunContext) -> Any:
    """Publish stored transactions to the transaction topic, without labels."""
    transactions_df = ctx.table("transactions")
    if ctx.options.earliest is not None:
        transactions_df = profiling.earliest_transactions(
            transactions_df, ctx.options.earliest
        )
    ctx.broker().publish(
        messages.to_event_messages(repartition_if_small(transactions_df)),
        uuid.uuid4().hex,
    )
    return {"topic": topics.TRANSACTIONS_TOPIC}


@_register_command("stream-score", *_SCORER_OPTIONS)
def _stream_score(ctx: RunContext) -> Any:
    """Score the transaction topic into the ledger and the outbox."""
    return _await_query(
        ctx.scorer().start(ctx.messages(topics.TRANSACTIONS_TOPIC), ctx.options.every)
    )


@_register_command("stream-labels", "labels", *_STREAMING_OPTIONS)
def _stream_labels(ctx: RunContext) -> Any:
    """Merge the label topic into the label ledger."""
    label_stream = ctx.messages(topics.LABELS_TOPIC)
    return _await_query(
        feedback.start_label_ingestion(
            label_stream, ctx.store(), ctx.broker(), ctx.options.every
        )
    )


@_register_command("stream-outbox", *_STREAMING_OPTIONS)
def _stream_outbox(ctx: RunContext) -> Any:
    """Deliver pending outgoing messages."""
    return _await_query(
        outbox.start_publisher(ctx.store(), ctx.broker(), interval=ctx.options.every)
    )


@_register_command("stream-metrics", *_STORE_OPTIONS, "every")
def _stream_metrics(ctx: RunContext) -> Any:
    """Keep the per-minute counts behind the service metrics up to date."""
    return _await_query(metering.start_metering(ctx.store(), ctx.options.every))


@_register_command("stream-loop", "labels", *_SCORER_OPTIONS)
def _stream_loop(ctx: RunContext) -> Any:
    """Run scoring, label feedback and delivery together."""
    return _await_query(
        ctx.scorer().start_loop(
            ctx.messages(topics.TRANSACTIONS_TOPIC, topics.LABELS_TOPIC),
            ctx.options.every,
        )
    )


@_register_command("backfill", "transactions", "history", *_STORE_OPTIONS)
def _backfill(ctx: RunContext) -> Any:
    """Load stored payments and their labels into the live history."""
    return {
        "loaded": upkeep.load_history(
            ctx.store(), ctx.table("transactions"), ctx.settings
        )
    }


@_register_command("expire", "clock", "history", *_STORE_OPTIONS)
def _expire(ctx: RunContext) -> Any:
    """Drop expired snapshots and history, and sort the ledger by id."""
    return {
        "superseded_folders": upkeep.clean_up_store(
            ctx.store(), ctx.options.clock, ctx.settings
        )
    }


@_register_command("lookup", "ids", *_STORE_OPTIONS)
def _lookup(ctx: RunContext) -> Any:
    """Fetch the stored predictions of some transactions."""
    return records(ctx.store().fetch(ctx.options.ids))


@_register_command("shadow", "bundles", *_STORE_OPTIONS)
def _run_shadow_comparison(ctx: RunContext) -> Any:
    """Compare all bundles on the features and labels that the streams have stored."""
    store = ctx.store()
    bundles = load_all_bundles(ctx.spark, ctx.path("bundles"))
    snapshots_and_labels = store.snapshots.read(), store.labels.read_added()
    return records(
        live.run_shadow_comparison(
            *snapshots_and_labels, bundles, ctx.workspace, ctx.settings
        )
    )


@_register_command("explain-alerts", "bundles", *_STORE_OPTIONS)
def _explain_alerts(ctx: RunContext) -> Any:
    """Explain the stream's alerts from the features stored with them."""
    explanations_df = live.explain_alerts(
        ctx.store().snapshots.read(), ctx.bundle(), ctx.workspace
    )
    return _summarize_output(ctx.workspace.alert_explanations, explanations_df)


@_register_command("parity", "bundles", *_STORE_OPTIONS)
def _check_parity(ctx: RunContext) -> Any:
    """Compare the stream's features and decisions with an offline rebuild."""
    parity_df = live.audit_parity(
        ctx.store().snapshots.read(), ctx.bundle(), ctx.workspace
    )
    return _summarize_output(ctx.workspace.report("feature_parity"), parity_df)


@_register_command("outage-impact", "outages", "bundles", *_STORE_OPTIONS)
def _measure_outage_impact(ctx: RunContext) -> Any:
    """Count the stream's decisions that would change if the history were lost in some periods."""
    outages_df = read_table(ctx.spark, ctx.options.outages)
    impact_df = live.report_outage_impact(
        ctx.store().snapshots.read(), outages_df, ctx.bundle(), ctx.workspace
    )
    return _summarize_output(ctx.workspace.report("outage_impact"), impact_df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("txnrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="shared folder for tables, reports and bundles",
        )
        subparser.add_argument(
            "--profile",
            choices=PROFILES,
            default="full",
            help="learner sizes to start from",
        )
        subparser.add_argument(
            "--settings", type=Path, help="TOML file whose values replace the profile's"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    overrides = tomllib.loads(options.settings.read_text()) if options.settings else {}
    if getattr(options, "label_delay_days", None) is not None:
        overrides["label_delay_days"] = options.label_delay_days
    return apply_overrides(PROFILES[options.profile], overrides)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as JSON, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    handler, _ = _COMMANDS[options.command]
    try:
        settings = _settings(options)
        spark = (
            SparkSession.getActiveSession()
            or session_builder(f"txnrisk {options.command}").getOrCreate()
        )
        print(
            to_json(
                handler(
                    RunContext(spark, options, Workspace(options.workspace), settings)
                )
            )
        )
    except RiskError as error:
        print(f"txnrisk {options.command}: {error}", file=sys.stderr)
        return 1
    return 0
