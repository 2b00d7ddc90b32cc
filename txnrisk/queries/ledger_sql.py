"""DuckDB SQL for the ledger and message queries."""

from txnrisk.queries.features_sql import build_features_sql
from txnrisk.queries.scoring_sql import bundle_scoring_sql
from txnrisk.schemas import CATEGORIES, MODEL_FEATURES


def _string_field_sql(name: str, pattern: str) -> str:
    is_match = f"json_type(body, '{name}') = 'VARCHAR' AND regexp_full_match(body->>'{name}', '(?s){pattern}')"
    return f"if({is_match}, body->>'{name}', NULL)"


def _numeric_field_sql(name: str, min_value: float, max_value: float) -> str:
    value = f"try_cast(body->>'{name}' AS DOUBLE)"
    is_numeric = rf"""(json_type(body, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(body->>'{name}', '-?\d+(\.\d+)?'))"""
    return f"if({is_numeric} AND {value} BETWEEN {min_value} AND {max_value}, {value}, NULL)"


def _decode_messages_sql(
    table: str, field_exprs: dict[str, str], optional: list[str], nullable: list[str]
) -> str:
    """Build SQL that parses distinct messages into one column per field (null if invalid) plus `violations`."""
    violation_checks = ", ".join(
        f"""if("{name}" IS NULL AND CASE coalesce(json_type(body, '{name}'), 'ABSENT')
            WHEN 'ABSENT' THEN {name not in optional + nullable} WHEN 'NULL' THEN {name not in nullable}
            ELSE true END, '{name}', NULL)""" for name in field_exprs
    )
    return f"""
    SELECT *, CASE WHEN body IS NULL THEN ['malformed'] ELSE list_sort(list_distinct(
        [{violation_checks}, if(list_has_all({list(field_exprs)}, json_keys(body)), NULL, 'extra_field')])) END AS violations
    FROM (
        SELECT *, {", ".join(f'{expr} AS "{name}"' for name, expr in field_exprs.items())}
        FROM (
            SELECT DISTINCT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
            FROM {table} WHERE payload IS NOT NULL
        )
    )
    """


_ID_PATTERN = ".{3,128}"
_LOCAL_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_TIMESTAMP_PATTERN = _LOCAL_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)"
_POPULATION_EXPR = _numeric_field_sql("city_population", 0, 9.2e18)

DECODED_EVENTS = _decode_messages_sql(
    "transaction_messages",
    {
        "schema_version": _string_field_sql("schema_version", r"1\.0"),
        "transaction_id": _string_field_sql("transaction_id", _ID_PATTERN),
        "customer_id": _string_field_sql("customer_id", _ID_PATTERN),
        "merchant_id": _string_field_sql("merchant_id", _ID_PATTERN),
        "timestamp": f"try_cast({_string_field_sql('timestamp', _TIMESTAMP_PATTERN)} AS TIMESTAMPTZ)",
        "amount": f"nullif({_numeric_field_sql('amount', 0, 1_000_000)}, 0)",
        "currency": _string_field_sql("currency", "USD"),
        "merchant_category": _string_field_sql(
            "merchant_category", "|".join([*CATEGORIES, "other"])
        ),
        "merchant_latitude": _numeric_field_sql("merchant_latitude", -90, 90),
        "merchant_longitude": _numeric_field_sql("merchant_longitude", -180, 180),
        "customer_home_latitude": _numeric_field_sql("customer_home_latitude", -90, 90),
        "customer_home_longitude": _numeric_field_sql(
            "customer_home_longitude", -180, 180
        ),
        "customer_state": _string_field_sql("customer_state", "[A-Z]{2}"),
        "city_population": f"if({_POPULATION_EXPR} % 1 = 0, {_POPULATION_EXPR}, NULL)::BIGINT",
    },
    optional=["schema_version", "currency"],
    nullable=[
        "customer_home_latitude",
        "customer_home_longitude",
        "customer_state",
        "city_population",
    ],
)

DECODED_LABELS = _decode_messages_sql(
    "label_messages",
    {
        "schema_version": _string_field_sql("schema_version", r"1\.0"),
        "transaction_id": _string_field_sql("transaction_id", _ID_PATTERN),
        "is_fraud": "MAP {'true': true, '1': true, 'false': false, '0': false}[(body->'is_fraud')::VARCHAR]",
        "observed_at": f"""try_cast(
            coalesce({_string_field_sql("observed_at", _TIMESTAMP_PATTERN)}, {_string_field_sql("observed_at", _LOCAL_TIMESTAMP_PATTERN)} || 'Z') AS TIMESTAMPTZ)""",
        "source": _string_field_sql("source", "chargeback|investigation|simulation"),
    },
    optional=["schema_version"],
    nullable=[],
)

EVENT_VIOLATIONS = f"SELECT message_id, len(violations) = 0 AS is_valid, violations FROM ({DECODED_EVENTS})"

LABEL_VIOLATIONS = f"SELECT message_id, len(violations) = 0 AS is_valid, violations FROM ({DECODED_LABELS})"

EVENTS_WITH_TIMELINESS = f"""
SELECT *, "timestamp" AS event_timestamp, epoch_us(received_at) - epoch_us("timestamp") AS lag_micros,
    CASE WHEN lag_micros < -300e6 THEN 'future' WHEN lag_micros > 86400e6 THEN 'stale' ELSE 'timely' END AS verdict
FROM ({DECODED_EVENTS}) WHERE len(violations) = 0
"""

UNIQUE_EVENTS = f"""
SELECT transaction_id, customer_id, merchant_id, event_timestamp, amount, merchant_category,
    coalesce(customer_state, 'NA') AS customer_state, customer_home_latitude, customer_home_longitude,
    merchant_latitude, merchant_longitude, coalesce(city_population, 0) AS city_population, message_id, received_at
FROM ({EVENTS_WITH_TIMELINESS}) WHERE verdict = 'timely'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
"""

UNIQUE_LABELS = f"""
SELECT transaction_id, is_fraud, observed_at, source AS label_source, message_id, received_at,
    count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM ({DECODED_LABELS}) WHERE len(violations) = 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, message_id) = 1
"""

_EVENTS_WITHOUT_HISTORY = f"""
SELECT *, 0.005::DOUBLE AS customer_confirmed_fraud_rate, 0.005::DOUBLE AS merchant_confirmed_fraud_rate,
    1::DOUBLE AS history_unavailable
FROM ({UNIQUE_EVENTS})
"""

DEGRADED_FEATURES = f"""
SELECT transaction_id, {", ".join(MODEL_FEATURES)} FROM ({build_features_sql(_EVENTS_WITHOUT_HISTORY, "false", "h.message_id")})
"""

DEGRADED_SCORES = f"""
SELECT transaction_id, fraud_probability, risk_level, decision, reason_codes, true AS degraded_mode
FROM ({bundle_scoring_sql(DEGRADED_FEATURES)})
"""

RESOLVED_REQUESTS = f"""
SELECT message_id, transaction_id,
    CASE WHEN decision IS NOT NULL THEN 'stored' WHEN row_number() OVER arrival = 1 THEN 'new'
         ELSE 'repeat' END AS outcome,
    if(decision IS NULL, first(message_id) OVER arrival, NULL) AS first_message_id,
    decision AS stored_decision, fraud_probability AS stored_probability
FROM ({EVENTS_WITH_TIMELINESS}) LEFT JOIN prediction_ledger USING (transaction_id) WHERE verdict = 'timely'
WINDOW arrival AS (PARTITION BY transaction_id ORDER BY received_at, message_id)
"""

LABELS_WITH_PREDICTIONS = f"""
SELECT transaction_id, is_fraud, observed_at, label_source, customer_id, merchant_id, amount, model_version,
    fraud_probability, decision
FROM ({UNIQUE_LABELS}) JOIN prediction_ledger USING (transaction_id)
"""

ORPHAN_LABELS = f"SELECT * FROM ({UNIQUE_LABELS}) ANTI JOIN prediction_ledger USING (transaction_id)"


def label_rates_sql(transactions_sql: str, labels_sql: str, join_condition: str) -> str:
    """Build SQL for the customer and merchant fraud rates of each transaction `t`, from labels `l` that satisfy `join_condition`."""

    def entity_rates_sql(entity: str) -> str:
        return f"""
        SELECT t.transaction_id, count(l.is_fraud) AS {entity}_labels,
            (count(*) FILTER (l.is_fraud) + 1) / ({entity}_labels + 200) AS {entity}_confirmed_fraud_rate
        FROM paid t LEFT JOIN known l ON t.{entity}_id = l.{entity}_id AND ({join_condition}) GROUP BY t.transaction_id
        """

    return f"""
    WITH paid AS MATERIALIZED ({transactions_sql}), known AS MATERIALIZED ({labels_sql})
    SELECT * FROM ({entity_rates_sql("customer")}) JOIN ({entity_rates_sql("merchant")}) USING (transaction_id)
    """


OBSERVED_LABEL_RATES = label_rates_sql(
    "FROM prediction_ledger",
    "FROM label_ledger JOIN prediction_ledger USING (transaction_id)",
    """l.observed_at <= t.event_timestamp
        AND (l.event_timestamp, l.transaction_id) < (t.event_timestamp, t.transaction_id)""",
)

REQUESTED_PREDICTIONS = """
SELECT transaction_id, event_timestamp, merchant_category, model_version, fraud_probability, decision, risk_level,
    degraded_mode, reason_codes_json::JSON::VARCHAR[] AS reason_codes
FROM prediction_ledger WHERE transaction_id IN (SELECT message_key FROM label_messages)
"""

RECOMPUTED_DECISIONS = """
SELECT transaction_id, ['APPROVE', 'REVIEW', 'BLOCK'][tier] AS new_decision,
    ['LOW', 'MEDIUM', 'HIGH'][tier] AS new_risk_level, decision AS stored_decision, new_decision <> decision AS changed
FROM (
    SELECT *, CASE WHEN fraud_probability >= 0.75 THEN 3 WHEN fraud_probability >= 0.30 OR degraded_mode THEN 2
        ELSE 1 END AS tier
    FROM prediction_ledger
)
"""

NEWEST_PREDICTIONS_FIRST = """
SELECT transaction_id, row_number() OVER (ORDER BY created_at DESC, transaction_id) AS position_no,
    created_at, decision, fraud_probability
FROM prediction_ledger
"""

OPERATIONS_OVERVIEW = """
SELECT count(*) AS transactions, count(*) FILTER (decision = 'APPROVE') AS approvals,
    count(*) FILTER (decision = 'REVIEW') AS reviews, count(*) FILTER (decision = 'BLOCK') AS blocks,
    reviews + blocks AS alerts, coalesce(fsum(amount) FILTER (decision <> 'APPROVE'), 0) AS amount_at_risk,
    blocks / nullif(transactions, 0) AS block_rate
FROM prediction_ledger
"""

SCORE_HISTOGRAM = """
SELECT decision, bin_no, bin_no / 40 AS bin_low, count(*) AS transactions
FROM (
    SELECT decision, len(list_filter(range(1, 40), lambda i: fraud_probability >= i / 40))::INT AS bin_no
    FROM prediction_ledger
) GROUP BY ALL
"""
