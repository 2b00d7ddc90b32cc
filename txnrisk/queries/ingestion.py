"""Queries over a delivery of raw card transaction files, stored in `source_files` and `source_manifest`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import raw_records
from txnrisk.plans import ingestion
from txnrisk.queries.inputs import create_workspace, table
from txnrisk.sources.deliveries import TableDelivery


def delivery(spark: SparkSession, data_dir: str) -> TableDelivery:
    return TableDelivery(
        table(spark, data_dir, "source_files"),
        table(spark, data_dir, "source_manifest"),
    )


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the files in the manifest, resolving the 22 expected columns by each file's header."""
    return delivery(spark, data_dir).records()


def source_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file in the manifest is present and matches its expected checksum."""
    source = delivery(spark, data_dir)
    return raw_records.audit_checksums(source.manifest, source.digests())


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw records in one row: record, fraud, distinct ID and null counts, value ranges and categories."""
    return raw_records.profile_source_records(raw_csv_scan(spark, data_dir))


def category_registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant categories that appear in either the delivery or the registry, but not both."""
    return raw_records.diff_category_registry(
        raw_records.count_by_category(raw_csv_scan(spark, data_dir))
    )


def rejected_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail validation, with their rejection reasons and without PII."""
    return raw_records.rejected_records(
        raw_records.validate_records(raw_csv_scan(spark, data_dir))
    )


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run all eight data quality checks on the delivery, write a JSON report and return violation counts."""
    return ingestion.validate_delivery(
        delivery(spark, data_dir), create_workspace(spark, "validation")
    )


def process_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the typed, pseudonymized transaction table and read it back."""
    return ingestion.process_delivery(
        delivery(spark, data_dir), create_workspace(spark, "processing")
    )
