"""Wire formats: parse and validate event and label messages, and serialize outgoing messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    map_keys,
    octet_length,
    split,
    struct,
    substring,
    unix_micros,
    when,
    xxhash64,
    year,
)

from txnrisk.functions import strict_json
from txnrisk.functions.clock import HOUR, MINUTE, utc_date
from txnrisk.functions.risk import category_value, is_alert
from txnrisk.functions.strict_json import (
    JsonField,
    flag,
    make_timestamp_reader,
    number,
    serialize,
    string,
    whole_number,
)
from txnrisk.functions.text import matches_fully
from txnrisk.operators.ordered import first_per_key
from txnrisk.runtime import with_optimizer_barrier
from txnrisk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    CATEGORIES,
    SCHEMA_VERSION,
    TRANSACTION_COLUMNS,
)
from txnrisk.settings import DEFAULT_SETTINGS, TimelinessSettings
from txnrisk.sources import topics

CURRENCY = "USD"
MAX_AMOUNT = 1_000_000
MAX_ERROR_LENGTH = 200


@dataclass(frozen=True)
class MessageField:
    """A field in a message schema. An `optional` field may be absent; a `nullable` field may be absent or null."""

    name: str
    read: strict_json.FieldReader
    rule: Callable[[Column], Column] = isnotnull
    optional: bool = False
    nullable: bool = False

    def is_sound(self) -> Column:
        """Return whether this field's typed column passes its validation rule. A null result counts as a failure."""
        return self.rule(col(self.name)).eqNullSafe(True)


def _is_identifier(text: Column) -> Column:
    return length(text).between(3, 128)


def _is_latitude(degrees: Column) -> Column:
    return F.abs(degrees) <= 90


def _is_longitude(degrees: Column) -> Column:
    return F.abs(degrees) <= 180


def _one_of(*allowed: str) -> Callable[[Column], Column]:
    return lambda text: text.isin(*allowed)


EVENT_FIELDS = (
    MessageField("schema_version", string, _one_of(SCHEMA_VERSION), optional=True),
    MessageField("transaction_id", string, _is_identifier),
    MessageField("customer_id", string, _is_identifier),
    MessageField("merchant_id", string, _is_identifier),
    MessageField("timestamp", make_timestamp_reader(needs_offset=True)),
    MessageField(
        "amount", number, lambda amount: (amount > 0) & (amount <= MAX_AMOUNT)
    ),
    MessageField("currency", string, _one_of(CURRENCY), optional=True),
    MessageField("merchant_category", string, _one_of(*CATEGORIES, "other")),
    MessageField("merchant_latitude", number, _is_latitude),
    MessageField("merchant_longitude", number, _is_longitude),
    MessageField("customer_home_latitude", number, _is_latitude, nullable=True),
    MessageField("customer_home_longitude", number, _is_longitude, nullable=True),
    MessageField(
        "customer_state",
        string,
        lambda text: matches_fully(text, "[A-Z]{2}"),
        nullable=True,
    ),
    MessageField(
        "city_population",
        whole_number,
        lambda population: population >= 0,
        nullable=True,
    ),
)
LABEL_FIELDS = (
    MessageField("schema_version", string, _one_of(SCHEMA_VERSION), optional=True),
    MessageField("transaction_id", string, _is_identifier),
    MessageField("is_fraud", flag),
    MessageField("observed_at", make_timestamp_reader(needs_offset=False)),
    MessageField(
        "source", string, _one_of("chargeback", "investigation", "simulation")
    ),
)


def _decode(messages: DataFrame, fields: Sequence[MessageField]) -> DataFrame:
    """Add a typed column per field, the sorted `violations` and `is_valid`. Null payloads are skipped.

    Parsing, casting and validation are separate steps so that no expression is evaluated twice.
    """
    field_names = [field.name for field in fields]
    payload = col("payload")
    texts = col("_texts")
    variants = col("_variants")
    # Strict parsing rejects duplicate keys, so counting the known fields is enough to detect extra ones.
    extra_field_count = array_size(map_keys(texts)) - reduce(
        add, (variants[name].isNotNull().cast("int") for name in field_names)
    )
    parsed_df = (
        messages.filter(payload.isNotNull())
        .withColumns(
            {
                "_sealed": strict_json.parse_with_sentinel(payload),
                "_texts": strict_json.parse_fields_as_text(payload),
            }
        )
        .withColumn(
            "_variants",
            strict_json.parse_fields_as_variants(col("_sealed"), payload, field_names),
        )
        .select(
            *messages.columns,
            when(variants.isNotNull(), extra_field_count).alias("_extras"),
            *(
                column.alias(f"_{name}_{suffix}")
                for name in field_names
                for suffix, column in JsonField.of(texts, variants, name)
                ._asdict()
                .items()
            ),
        )
    )
    json_fields = {
        name: JsonField(col(f"_{name}_text"), col(f"_{name}_kind"))
        for name in field_names
    }

    def is_omitted(field: MessageField) -> Column:
        text, json_type = json_fields[field.name]
        return (
            (text if field.nullable else json_type)
            .isNull()
            .alias(f"_{field.name}_excused")
        )

    non_required_fields = [
        field for field in fields if field.optional or field.nullable
    ]
    typed_columns = (
        field.read(json_fields[field.name]).alias(field.name) for field in fields
    )
    typed_df = with_optimizer_barrier(parsed_df).select(
        *messages.columns,
        "_extras",
        *typed_columns,
        *map(is_omitted, non_required_fields),
    )

    checks = {field.name: field.is_sound() for field in fields} | {
        "extra_field": col("_extras") == 0
    }
    for field in non_required_fields:
        checks[field.name] |= col(f"_{field.name}_excused")
    failed_checks = concat_ws(
        ",", *(when(~checks[name], name) for name in sorted(checks))
    )
    validated_df = with_optimizer_barrier(typed_df).withColumn(
        "_violated", when(isnull("_extras"), "malformed").otherwise(failed_checks)
    )
    return with_optimizer_barrier(validated_df, "_violated").select(
        *messages.columns,
        *field_names,
        array_remove(split("_violated", ","), "").alias("violations"),
        (col("_violated") == "").alias("is_valid"),
    )


def decode_events(
    messages: DataFrame, limits: TimelinessSettings = DEFAULT_SETTINGS.timeliness
) -> DataFrame:
    """Parse transaction messages into transaction columns and their schema `violations`.

    Valid events also get `lag_micros` and a `verdict`: timely, stale or future. Lag is measured
    against the message's own `received_at`, so verdicts are deterministic on replay.
    """
    lag = unix_micros("received_at") - unix_micros("event_timestamp")
    verdict = (
        when(lag < -limits.max_lead_minutes * MINUTE, "future")
        .when(lag > limits.max_age_hours * HOUR, "stale")
        .otherwise("timely")
    )
    return (
        _decode(messages, EVENT_FIELDS)
        .withColumnRenamed("timestamp", "event_timestamp")
        .withColumns({"lag_micros": lag, "verdict": when(col("is_valid"), verdict)})
    )


def decode_labels(messages: DataFrame) -> DataFrame:
    """Parse label messages into label columns and their schema `violations`."""
    return _decode(messages, LABEL_FIELDS).withColumnRenamed("source", "label_source")


def filter_timely_events(events: DataFrame) -> DataFrame:
    return events.filter(col("verdict") == "timely")


def with_defaults(events: DataFrame) -> DataFrame:
    """Fill missing `customer_state` and `city_population` values in decoded events with defaults."""
    return events.withColumns(
        {
            "customer_state": category_value("customer_state"),
            "city_population": coalesce("city_population", lit(0)),
        }
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first timely decoded event for each transaction id, with defaults filled in."""
    accepted_df = with_defaults(filter_timely_events(events)).select(
        *TRANSACTION_COLUMNS, "message_id", "received_at"
    )
    return first_per_key(accepted_df, ["transaction_id"], ARRIVAL_ORDER_COLUMNS)


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the valid decoded labels with their arrival metadata."""
    return labels.filter("is_valid").select(
        "transaction_id",
        "is_fraud",
        "observed_at",
        "label_source",
        "message_id",
        "received_at",
    )


def _timeliness_verdict(decoded_df: DataFrame) -> Column:
    """Return the timeliness verdict. Labels may have any date, so they always count as timely."""
    return col("verdict") if "verdict" in decoded_df.columns else lit("timely")


def is_rejected(decoded_df: DataFrame) -> Column:
    """Return whether a decoded event or label is invalid, stale or future-dated."""
    return ~col("is_valid") | (_timeliness_verdict(decoded_df) != "timely")


def dead_letters(decoded_df: DataFrame, source_topic: str) -> DataFrame:
    """Return deduplicated dead-letter records for rejected events or labels, without payment or customer data."""
    rejected_df = with_dead_letter_columns(
        decoded_df.filter(is_rejected(decoded_df)), source_topic
    )
    error_columns = rejected_df.columns[len(decoded_df.columns) + 1 :]
    return rejected_df.select(
        "source_topic", "message_id", "message_key", "received_at", *error_columns
    ).distinct()


def with_dead_letter_columns(decoded_df: DataFrame, source_topic: str) -> DataFrame:
    """Add the dead-letter columns. They are meaningless for accepted messages, whose payloads are not re-parsed.

    Only the schema version and transaction id are extracted from a payload, or its byte length if it is not JSON.
    """
    is_valid = col("is_valid")
    payload = when(is_rejected(decoded_df), col("payload"))
    error_message = (
        when(
            ~is_valid,
            concat(lit("schema violations: "), array_join("violations", ", ")),
        )
        .when(_timeliness_verdict(decoded_df) == "stale", "event is too old to score")
        .otherwise("event is dated in the future")
    )
    retained_fields = ("schema_version", "transaction_id")
    quoted_payload = col("spelled")
    texts = strict_json.parse_fields_as_text(quoted_payload)
    variants = strict_json.parse_fields_as_variants(
        strict_json.parse_with_sentinel(quoted_payload), quoted_payload, retained_fields
    )
    return (
        decoded_df.withColumn(
            "is_json",
            strict_json.extract_verified_value(
                strict_json.parse_with_sentinel(payload), payload
            ).isNotNull(),
        )
        .withColumn("spelled", when(col("is_json"), strict_json.quote_numbers(payload)))
        .select(
            *decoded_df.columns,
            lit(source_topic).alias("source_topic"),
            when(is_valid, "ValueError")
            .otherwise("ValidationError")
            .alias("error_type"),
            substring(error_message, 1, MAX_ERROR_LENGTH).alias("error_message"),
            *(
                string(JsonField.of(texts, variants, name)).alias(f"payload_{name}")
                for name in retained_fields
            ),
            when(~col("is_json"), octet_length(payload)).alias("payload_bytes"),
        )
    )


def to_dead_letter_messages(dead_letters_df: DataFrame) -> DataFrame:
    """Serialize dead-letter records as versioned JSON messages, keeping their original message key."""
    payload = serialize(
        lit(SCHEMA_VERSION).alias("schema_version"),
        "source_topic",
        "error_type",
        "error_message",
        "received_at",
        concat_ws(":", "source_topic", "message_id").alias("trace_id"),
        struct(
            col("payload_schema_version").alias("schema_version"),
            col("payload_transaction_id").alias("transaction_id"),
            "payload_bytes",
        ).alias("sanitized_payload"),
    )
    return topics.to_outgoing_messages(
        dead_letters_df,
        lit(topics.DEAD_LETTERS_TOPIC),
        xxhash64("source_topic", "message_id"),
        col("message_key"),
        payload,
    )


def to_event_messages(transactions: DataFrame) -> DataFrame:
    """Serialize transactions as unlabeled event messages, dropping rows that violate the schema.

    `received_at` is set to the event time, so the scorer accepts the messages however old the data is.
    """
    message_columns = {
        "schema_version": lit(SCHEMA_VERSION),
        "currency": lit(CURRENCY),
        "timestamp": col("event_timestamp"),
    }
    checks = (
        field.is_sound() | (isnull(field.name) & field.nullable)
        for field in EVENT_FIELDS
    )
    has_four_digit_year = year(utc_date(col("timestamp"))).between(1, 9999)
    return topics.to_outgoing_messages(
        transactions.withColumns(message_columns).filter(
            reduce(and_, checks, has_four_digit_year)
        ),
        lit(topics.TRANSACTIONS_TOPIC),
        xxhash64("transaction_id"),
        col("transaction_id"),
        serialize(*(field.name for field in EVENT_FIELDS)),
        received_at=col("event_timestamp"),
    )


def stored_reason_codes() -> Column:
    """Parse a stored prediction's JSON reason codes into an array."""
    return from_json("reason_codes_json", "array<string>").alias("reason_codes")


def score_topic() -> Column:
    """Return the output topic for a prediction. Alerts are published to the alert topic only."""
    return when(is_alert(col("decision")), topics.ALERTS_TOPIC).otherwise(
        topics.PREDICTIONS_TOPIC
    )


def score_payload(threshold_version: Column) -> Column:
    """Serialize a stored prediction as a score message, omitting the customer, merchant and amount."""
    return serialize(
        lit(SCHEMA_VERSION).alias("schema_version"),
        "transaction_id",
        "fraud_probability",
        "risk_level",
        "decision",
        "model_version",
        threshold_version.alias("threshold_version"),
        "latency_ms",
        stored_reason_codes(),
        "degraded_mode",
    )
