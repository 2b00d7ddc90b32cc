"""Validate a delivery of raw files, load it into the transaction table and write exploratory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.errors import DeliveryError
from txnrisk.operators import profiling, raw_records
from txnrisk.plans.workspace import Workspace
from txnrisk.runtime import materialize, run_concurrently
from txnrisk.settings import DEFAULT_SETTINGS, Settings
from txnrisk.sources.deliveries import Delivery
from txnrisk.sources.reports import records, write_csv, write_json
from txnrisk.sources.tables import replace_table, stage_to_scratch_table


def validate_delivery(
    delivery: Delivery,
    workspace: Workspace,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Run the eight delivery checks and write `validation.json`. If `strict`, then raise on any failure.

    Shifted cells can make any number of categories, so they are listed in a table of their own, `categories`.
    """
    raw_df = delivery.records()
    statistics, category_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(
            raw_records.compute_record_statistics(raw_df, settings.splits)
        ),
        lambda: replace_table(
            raw_records.count_by_category(raw_df), workspace.report("categories")
        ),
    )
    checksum_audit = raw_records.audit_checksums(delivery.manifest, delivery.digests())
    registry_diff = raw_records.diff_category_registry(category_counts)
    checks = materialize(
        raw_records.run_delivery_checks(
            statistics, registry_diff, checksum_audit, delivery.manifest
        )
    )

    violations = dict(sorted(checks.select("check_name", "violations").collect()))
    failures = [name for name, count in violations.items() if count]
    (profile,) = records(statistics.select(*raw_records.PROFILE_COLUMNS))
    profile |= {
        "distinct_categories": category_counts.count(),
        "categories": workspace.report("categories"),
    }
    report = {
        "passed": not failures,
        "failures": failures,
        "violations": violations,
        "profile": profile,
    }
    write_json(checks.sparkSession, workspace.report("validation.json"), report)
    if strict and failures:
        raise DeliveryError(
            f"failed checks: {', '.join(failures)}; see {workspace.report('validation.json')}"
        )
    return checks


def process_delivery(
    delivery: Delivery, workspace: Workspace, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the transaction table, sorted by event time, and the rejected records table.

    Personal data is dropped before anything is stored or shuffled by id.
    """
    validated_df = stage_to_scratch_table(
        raw_records.validate_records(
            delivery.records(), settings.pseudonym_salt, settings.splits
        )
    )
    replace_table(
        raw_records.rejected_records(validated_df), workspace.rejected_records
    )
    transactions = raw_records.get_valid_transactions(validated_df)
    return replace_table(
        transactions.orderBy("event_timestamp", "transaction_id"),
        workspace.transactions,
    )


def write_eda_reports(transactions: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the dataset summary and one fraud-rate report per dimension, and return the fraud-rate rows."""
    spark = transactions.sparkSession
    (summary,) = records(profiling.dataset_summary(transactions))
    write_json(spark, workspace.report("dataset_summary.json"), summary)
    fraud_rates = materialize(profiling.fraud_by_dimension(transactions))
    write_csv(
        fraud_rates, workspace.report("fraud_by_dimension"), one_file_per="dimension"
    )
    return fraud_rates
