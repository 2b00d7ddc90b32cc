"""Model bundles: an encoder, classifier, calibrator and thresholds that are deployed together."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, xxhash64

from txnrisk.errors import BundleError, SettingsError
from txnrisk.functions.numeric import let, fast_round
from txnrisk.models import calibration
from txnrisk.models.classifiers import (
    Classifier,
    NodeTableClassifier,
    TrainedClassifier,
)
from txnrisk.models.encoder import Encoder, ModelInput
from txnrisk.models.forest import Forest
from txnrisk.schemas import MODEL_FEATURES
from txnrisk.settings import Thresholds
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.reports import read_json, records, write_json
from txnrisk.sources.tables import (
    write_new_version,
    get_latest_version_path,
    list_versions,
)

# Schema of an encoder entry in a bundle table. `pooled` is optional and only set when rare categories share an input.
ENCODER_SCHEMA = "input_name string, feature string, category string, divisor double, pooled array<string>"

_METADATA_FILE = "bundle.json"
_CLASSIFIER_DIR = "classifier"


def feature_schema_hash(feature_names: Sequence[str] = MODEL_FEATURES) -> str:
    """Return a hash of a model's ordered feature names."""
    return hashlib.sha256(json.dumps(list(feature_names)).encode()).hexdigest()


def dataset_hash(df: DataFrame) -> str:
    """Return a content hash of a DataFrame that is independent of row order and partitioning."""
    row_count, checksum = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(
        f"{df.schema.simpleString()}:{row_count}:{checksum}".encode()
    ).hexdigest()


@dataclass(frozen=True)
class Lineage:
    """A bundle's version, training data provenance and release metrics. Timestamps are ISO 8601 strings."""

    model_version: str
    model_type: str
    threshold_version: str
    dataset_hash: str
    feature_names: list[str]
    feature_schema_hash: str
    training_cutoff: str
    created_at: str
    test_metrics: dict[str, float | None]
    training_seconds: float | None = None


@dataclass(frozen=True)
class Bundle:
    lineage: Lineage
    encoder: Encoder
    classifier: Classifier
    calibrator: calibration.Calibrator
    thresholds: Thresholds
    # Thresholds tuned on rounded probabilities must be compared with probabilities rounded the same way.
    probability_decimals: int | None = None

    def __post_init__(self) -> None:
        hashes = {
            self.lineage.feature_schema_hash,
            feature_schema_hash(self.lineage.feature_names),
        }
        if hashes != {feature_schema_hash()}:
            raise BundleError(
                f"bundle {self.lineage.model_version} has a feature hash other than this library's"
            )

    def probability(self, raw_score: Column) -> Column:
        calibrated = self.calibrator.probability(raw_score)
        decimals = self.probability_decimals
        return (
            calibrated
            if decimals is None
            else let(calibrated, lambda value: fast_round(value, decimals))
        )


def save_bundle(spark: SparkSession, bundle: Bundle, registry_path: str) -> str:
    """Save a trained bundle as the current version in a registry directory, keeping older versions."""

    def write_version(version_dir: str) -> None:
        bundle.classifier.save(spark, f"{version_dir}/{_CLASSIFIER_DIR}")
        metadata = {
            **asdict(bundle.lineage),
            "review_threshold": bundle.thresholds.review,
            "block_threshold": bundle.thresholds.block,
            "probability_decimals": bundle.probability_decimals,
            "calibrator": calibration.to_record(bundle.calibrator),
            "encoder": bundle.encoder.to_record(),
        }
        write_json(spark, f"{version_dir}/{_METADATA_FILE}", metadata)

    return write_new_version(spark, registry_path, write_version)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load the current bundle from a registry directory or bundle table. Pass a version directory to pin that version.

    Raises `BundleError` if the thresholds are out of order or the feature hash does not match.
    """
    version_path = get_latest_version_path(spark, path)
    fs = HadoopFileSystem(spark)
    if not fs.exists(version_path):
        raise BundleError(f"there is no model bundle at {path}")
    if not _is_saved_bundle(fs, version_path):
        return load_current_bundle(spark.read.parquet(version_path))
    metadata = read_json(spark, f"{version_path}/{_METADATA_FILE}")
    encoder = Encoder.from_record(metadata["encoder"])
    classifier = TrainedClassifier.load(spark, f"{version_path}/{_CLASSIFIER_DIR}")
    return _bundle(
        metadata, encoder, classifier, calibration.from_record(metadata["calibrator"])
    )


def list_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Return the version, thresholds and release metrics of every bundle in a registry directory or bundle table."""
    version_path = get_latest_version_path(spark, path)
    if not _is_saved_bundle(HadoopFileSystem(spark), version_path):
        return spark.read.parquet(version_path)
    schema = """
        model_version string, model_type string, created_at timestamp, review_threshold double, block_threshold double,
        test_metrics struct<pr_auc double, cost_per_transaction double>
    """
    return spark.read.json(
        path,
        schema,
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter=_METADATA_FILE,
    )


def load_all_bundles(spark: SparkSession, path: str) -> list[Bundle]:
    """Load all bundles in a registry directory or bundle table, newest first, validating each as in `load_bundle`."""
    version_path = get_latest_version_path(spark, path)
    fs = HadoopFileSystem(spark)
    if fs.exists(version_path) and not _is_saved_bundle(fs, version_path):
        return _load_table_bundles(spark.read.parquet(version_path))
    return [
        load_bundle(spark, version)
        for version in reversed(list_versions(spark, path) or [path])
    ]


def load_current_bundle(bundles_df: DataFrame) -> Bundle:
    """Load the latest bundle from a table of deployed forests."""
    return _load_table_bundles(bundles_df, limit=1)[0]


def encoder_to_entries(encoder: Encoder) -> list[dict[str, Any]]:
    """Serialize an encoder to records matching `ENCODER_SCHEMA`."""
    return [
        {
            "input_name": model_input.name,
            "feature": model_input.feature,
            "category": model_input.categories and model_input.categories[0],
            "divisor": model_input.divisor,
            "pooled": (
                model_input.categories
                if len(model_input.categories or ()) > 1
                else None
            ),
        }
        for model_input in encoder.inputs
    ]


def encoder_from_entries(entries: Sequence[Mapping[str, Any]]) -> Encoder:
    """Deserialize an encoder from the records produced by `encoder_to_entries`."""
    return Encoder([_input_from_entry(**entry) for entry in entries])


def model_from_node_table(
    entries: Sequence[Mapping[str, Any]], nodes: pd.DataFrame
) -> tuple[Encoder, Classifier]:
    """Build an encoder and a forest classifier from encoder entries and nodes in bundle table format."""
    encoder = encoder_from_entries(entries)
    index_by_name = {name: index for index, name in enumerate(encoder.names)}
    indexed_nodes = nodes.assign(
        input_no=nodes["input_name"].map(index_by_name.__getitem__, na_action="ignore"),
        value=nodes["fraud_share"],
    )
    return encoder, NodeTableClassifier(Forest.from_nodes(indexed_nodes, averaged=True))


def _load_table_bundles(
    bundles_df: DataFrame, limit: int | None = None
) -> list[Bundle]:
    sorted_df = bundles_df.orderBy(desc("created_at"), desc("model_version"))
    if not (rows := records(sorted_df.limit(limit) if limit else sorted_df)):
        raise BundleError("the bundle table is empty")
    return [
        _bundle(
            row,
            *model_from_node_table(row["encoder"], pd.DataFrame(row["nodes"])),
            _calibrator_from_row(row),
        )
        for row in rows
    ]


def _calibrator_from_row(row: Mapping[str, Any]) -> calibration.Calibrator:
    return calibration.Isotonic(
        *(
            [knot[name] for knot in row["knots"]]
            for name in ("raw_score", "probability")
        )
    )


def _input_from_entry(
    input_name: str,
    feature: str,
    category: str | None,
    divisor: float,
    pooled: list[str] | None = None,
) -> ModelInput:
    return ModelInput(
        input_name, feature, divisor, None if category is None else pooled or [category]
    )


def _is_saved_bundle(fs: HadoopFileSystem, path: str) -> bool:
    return not fs.is_file(path) and fs.exists(f"{path}/{_METADATA_FILE}")


def _bundle(
    record: dict[str, Any],
    encoder: Encoder,
    classifier: Classifier,
    calibrator: calibration.Calibrator,
) -> Bundle:
    try:
        thresholds = Thresholds(record["review_threshold"], record["block_threshold"])
    except SettingsError as error:
        raise BundleError(f"bundle {record['model_version']}: {error}") from error
    lineage = Lineage(
        **{field.name: record.get(field.name) for field in fields(Lineage)}
    )
    return Bundle(
        lineage,
        encoder,
        classifier,
        calibrator,
        thresholds,
        record.get("probability_decimals"),
    )
