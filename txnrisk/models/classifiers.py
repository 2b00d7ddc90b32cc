"""Fitted classifiers: linear, boosted and bagged models trained by this library, and forests deployed as node tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any, ClassVar, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, expr, lit, zip_with

from txnrisk.errors import TooManyRowsError, UnsupportedModelError
from txnrisk.functions.numeric import nested_literal, let, sigmoid
from txnrisk.models.encoder import Encoder
from txnrisk.models.forest import MAX_NODES, Forest, StoredForest
from txnrisk.runtime import collect_bounded, with_optimizer_barrier, get_shared_dir
from txnrisk.sources.files import HadoopFileSystem, distribute_to_workers
from txnrisk.sources.reports import read_json, write_json
from txnrisk.sources.tables import create_dataframe_from_arrow, write_parquet

# The vector column that models are fitted on.
INPUTS_COLUMN = "model_inputs"
# Forests up to this size are compiled into the query; larger ones are evaluated in Python workers.
MAX_COMPILED_NODES = 10_000
MAX_COMPILED_TREES = 100
# Fitted forests up to this size are shipped with the tasks; workers read larger ones from the shared directory.
MAX_BROADCAST_NODES = 100_000

_METADATA_FILE = "model.json"


class Classifier(Protocol):
    def with_score(self, features: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        """Add the uncalibrated fraud probability as column `name`."""

    def trees(self) -> Forest:
        """Return the model's trees, or raise `UnsupportedModelError` if it is not tree-based."""


@dataclass(frozen=True)
class NodeTableClassifier:
    """A forest that scores each row as the mean fraud rate of the leaves it reaches."""

    forest: Forest

    def with_score(self, features: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        if (
            len(self.forest.left) > MAX_COMPILED_NODES
            or len(self.forest.roots) > MAX_COMPILED_TREES
        ):
            return features.withColumn(name, self.forest.output(encoder.array()))
        column_names = [f"_input_{index}" for index in range(len(encoder.inputs))]
        input_columns = {
            column_names[index]: encoder.inputs[index].value()
            for index in set(self.forest.input_no)
        }
        # The lambda excludes this step from whole-stage codegen, which would inline all trees into one
        # method too large for the JVM to compile. Without it, Spark splits them into small methods.
        score = expr(self.forest.output_sql(column_names)) + let(
            lit(0.0), lambda zero: zero
        )
        return with_optimizer_barrier(
            features.withColumns(input_columns)
            .withColumn(name, score)
            .drop(*input_columns),
            name,
        )

    def trees(self) -> Forest:
        return self.forest


class TrainedClassifier(ABC):
    """Base class for classifiers that are fitted on input vectors and can be saved and loaded."""

    kind: ClassVar[str]

    @staticmethod
    def load(spark: SparkSession, path: str) -> TrainedClassifier:
        description = read_json(spark, f"{path}/{_METADATA_FILE}")
        class_by_kind = {
            model_class.kind: model_class
            for model_class in (LinearModel, BaggedTrees, BoostedTrees)
        }
        return class_by_kind[description.pop("kind")]._read(spark, path, description)

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark,
            f"{path}/{_METADATA_FILE}",
            {"kind": self.kind, **self._write(spark, path)},
        )

    def with_score(self, features: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        return with_optimizer_barrier(
            self.score_encoded(
                features.withColumn(INPUTS_COLUMN, encoder.vector()), name
            ).drop(INPUTS_COLUMN),
            name,
        )

    @abstractmethod
    def score_encoded(self, encoded_df: DataFrame, name: str) -> DataFrame:
        """Like `with_score`, but for a DataFrame that already has the input vector column."""

    @abstractmethod
    def trees(self) -> Forest:
        """Return the trees, which output a score for bagged models and log-odds for boosted models."""

    @abstractmethod
    def _write(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write large artifacts under `path` and return the remaining state as metadata."""

    @classmethod
    @abstractmethod
    def _read(
        cls, spark: SparkSession, path: str, description: dict[str, Any]
    ) -> TrainedClassifier: ...


@dataclass(frozen=True)
class LinearModel(TrainedClassifier):
    kind = "linear"
    coefficients: list[float]
    intercept: float

    def score_encoded(self, encoded_df: DataFrame, name: str) -> DataFrame:
        terms = zip_with(
            vector_to_array(INPUTS_COLUMN),
            nested_literal(self.coefficients, "array<double>"),
            lambda x, coef: x * coef,
        )
        return encoded_df.withColumn(
            name, sigmoid(aggregate(terms, lit(self.intercept), _add_term))
        )

    def trees(self) -> Forest:
        raise UnsupportedModelError("the model has no trees")

    def _write(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def _read(
        cls, spark: SparkSession, path: str, description: dict[str, Any]
    ) -> LinearModel:
        return cls(**description)


class TreeModel(TrainedClassifier):
    """Base class for tree ensembles. `settings` holds the training hyperparameters."""

    settings: dict[str, Any]

    @abstractmethod
    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes in the schema that `Forest.from_nodes` expects."""


@dataclass(frozen=True, eq=False)
class BoostedTrees(TreeModel):
    """Boosted trees whose log-odds are `base_margin` plus the summed leaf values. `settings` bounds the node count."""

    kind = "boosted_trees"
    nodes: pd.DataFrame
    settings: dict[str, Any]
    base_margin: float

    def score_encoded(self, encoded_df: DataFrame, name: str) -> DataFrame:
        return encoded_df.withColumn(
            name, sigmoid(self.trees().output(vector_to_array(INPUTS_COLUMN)))
        )

    def trees(self) -> Forest:
        return replace(
            Forest.from_nodes(self.nodes, averaged=False), offset=self.base_margin
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        typed_nodes = self.nodes.astype(
            {name: "Int32" for name in self.nodes if name.endswith("_no")}
        )
        return create_dataframe_from_arrow(
            spark, pa.Table.from_pandas(typed_nodes, preserve_index=False)
        )

    def _write(self, spark: SparkSession, path: str) -> dict[str, Any]:
        write_parquet(self.node_table(spark), f"{path}/nodes")
        return {"settings": self.settings, "base_margin": self.base_margin}

    @classmethod
    def _read(
        cls, spark: SparkSession, path: str, description: dict[str, Any]
    ) -> BoostedTrees:
        return cls(collect_nodes(spark.read.parquet(f"{path}/nodes")), **description)


@dataclass(frozen=True, eq=False)
class BaggedTrees(TreeModel):
    """Bagged trees that score each row as the mean fraud rate of the leaves it reaches.

    The size of fully grown trees scales with the training data, so their nodes stay in a materialized `table`.
    """

    kind = "bagged_trees"
    table: DataFrame
    settings: dict[str, Any]

    @property
    def nodes(self) -> pd.DataFrame:
        """Collect all nodes to the driver. Large forests are fitted, saved, loaded and scored without this."""
        return collect_nodes(self.table)

    def score_encoded(self, encoded_df: DataFrame, name: str) -> DataFrame:
        return encoded_df.withColumn(
            name, self._for_workers.output(vector_to_array(INPUTS_COLUMN))
        )

    def trees(self) -> Forest:
        return Forest.from_nodes(self.nodes, averaged=True)

    def node_table(self, spark: SparkSession) -> DataFrame:
        return self.table

    @cached_property
    def _for_workers(self) -> Forest | StoredForest:
        node_counts = dict(
            collect_bounded(self.table.groupBy("tree_no").count(), "trees")
        )
        if sum(node_counts.values()) <= MAX_BROADCAST_NODES:
            return self.trees()
        spark = self.table.sparkSession
        scratch_dir = HadoopFileSystem(spark).make_scratch_folder(get_shared_dir(spark))
        leaf_defaults = {
            "input_no": lit(0),
            "left_no": "node_no",
            "right_no": "node_no",
        }
        index_columns = (
            coalesce(name, default).cast("bigint").alias(name)
            for name, default in leaf_defaults.items()
        )
        nodes_df = self.table.select(
            "tree_no", "node_no", "threshold", "cover", "value", *index_columns
        )
        write_parquet(nodes_df, scratch_dir, ["tree_no"])
        return StoredForest(
            distribute_to_workers(spark, scratch_dir), sorted(node_counts)
        )

    def _write(self, spark: SparkSession, path: str) -> dict[str, Any]:
        write_parquet(self.table, f"{path}/nodes")
        return {"settings": self.settings}

    @classmethod
    def _read(
        cls, spark: SparkSession, path: str, description: dict[str, Any]
    ) -> BaggedTrees:
        return cls(spark.read.parquet(f"{path}/nodes"), **description)


def _add_term(total: Column, term: Column) -> Column:
    return total + term


def collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    """Collect a materialized node table, sorted by tree and node. Raise if it is too large for a single process."""
    if (count := nodes.count()) > MAX_NODES:
        raise TooManyRowsError(
            f"the model has {count:,} nodes; at most {MAX_NODES:,} can be sent to Python workers"
        )
    return (
        nodes.toArrow()
        .to_pandas()
        .sort_values(["tree_no", "node_no"], ignore_index=True)
    )
