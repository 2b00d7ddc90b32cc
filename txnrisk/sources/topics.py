"""Message topics backed by Kafka or Parquet directories, or replayed from tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft

from txnrisk.runtime import union_all
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.tables import create_local_dataframe, stream_table, write_parquet

# Topic names shared by producers and consumers.
TRANSACTIONS_TOPIC = "transactions.v1"
PREDICTIONS_TOPIC = "fraud_predictions.v1"
ALERTS_TOPIC = "fraud_alerts.v1"
LABELS_TOPIC = "fraud_labels.v1"
DEAD_LETTERS_TOPIC = "dead_letter_transactions.v1"

_TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, topic string"
_OFFSET_BITS = 48


def replay_message_tables(
    spark: SparkSession, paths_by_topic: Mapping[str, str]
) -> DataFrame:
    """Replay one message table per topic as a single stream, in the same format as `Broker.subscribe`."""
    return union_all(
        stream_table(spark, path, MESSAGE_SCHEMA).withColumn("topic", lit(topic))
        for topic, path in paths_by_topic.items()
    )


def to_outgoing_messages(
    df: DataFrame,
    topic: Column,
    message_id: Column,
    key: Column,
    payload: Column,
    received_at: Column | None = None,
) -> DataFrame:
    """Convert rows to the format `Broker.publish` expects. A resent message must keep its ID."""
    return df.select(
        topic.alias("topic"),
        message_id.alias("message_id"),
        key.alias("message_key"),
        payload.alias("payload"),
        (current_timestamp() if received_at is None else received_at).alias(
            "received_at"
        ),
    )


class Broker(Protocol):
    def subscribe(self, *topics: str) -> DataFrame:
        """Read topics from the beginning as a single message stream with a `topic` column."""

    def publish(self, messages: DataFrame, part: str) -> None:
        """Publish messages built by `to_outgoing_messages` to their topics. Retries pass the same `part`."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores each topic as a Parquet directory under `root`. Publishing is idempotent per part."""

    spark: SparkSession
    root: str

    def subscribe(self, *topics: str) -> DataFrame:
        paths_by_topic = {topic: f"{self.root}/topic={topic}" for topic in topics}
        for path in paths_by_topic.values():
            HadoopFileSystem(self.spark).make_folder(path)
        return replay_message_tables(self.spark, paths_by_topic)

    def publish(self, messages: DataFrame, part: str) -> None:
        fs = HadoopFileSystem(self.spark)
        with fs.temporary_folder(f"{self.root}/_drafts") as staging_path:
            write_parquet(messages, staging_path, partition_by=["topic"])
            for topic_dir in fs.names(staging_path, "topic=*"):
                target_path = f"{self.root}/{topic_dir}/part={part}"
                if not fs.exists(target_path):
                    fs.reveal(f"{staging_path}/{topic_dir}", target_path)

    def published(self) -> DataFrame:
        """Return all messages published so far, with a `topic` column."""
        if not HadoopFileSystem(self.spark).names(self.root, "topic=*/part=*"):
            return create_local_dataframe(self.spark, [], _TOPIC_SCHEMA)
        return self.spark.read.schema(_TOPIC_SCHEMA).parquet(self.root).drop("part")


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker with at-least-once delivery. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str

    def subscribe(self, *topics: str) -> DataFrame:
        # An offset limit would stop each partition at a different time. Live jobs split backlogs by arrival instead.
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, part: str) -> None:
        to_kafka_records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    return records.select(
        "topic",
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to Kafka records. Kafka assigns its own offsets and timestamps."""
    return messages.select(
        "topic", col("message_key").alias("key"), col("payload").alias("value")
    )
