"""DuckDB SQL that computes the final results of the live jobs in batch over the full tables."""

from txnrisk.operators.service_metrics import LATENCY_BOUNDS_MS, SCORE_BOUNDS
from txnrisk.queries.features_sql import build_features_sql
from txnrisk.queries.ledger_sql import (
    DEGRADED_SCORES,
    UNIQUE_EVENTS,
    UNIQUE_LABELS,
    EVENTS_WITH_TIMELINESS,
    label_rates_sql,
)
from txnrisk.queries.scoring_sql import bundle_scoring_sql
from txnrisk.schemas import NUMERIC_FEATURES, WARM_START_FEATURES

_ARRIVED_EARLIER = "({0}.received_at, {0}.message_id) < (t.received_at, t.message_id)"
_PRIOR_RATES = "0.005::DOUBLE AS customer_confirmed_fraud_rate, 0.005::DOUBLE AS merchant_confirmed_fraud_rate"
_NEW_EVENTS = f"SELECT * FROM ({UNIQUE_EVENTS}) ANTI JOIN prediction_ledger USING (transaction_id)"
_PREDICTION_COLUMNS = """
    transaction_id, event_timestamp, customer_id, merchant_id, amount, merchant_category, model_version,
    fraud_probability, decision, risk_level, history_unavailable = 1 AS degraded_mode, reason_codes,
    if(decision = 'APPROVE', 'fraud_predictions.v1', 'fraud_alerts.v1') AS topic
"""


def _live_features_sql(events_sql: str) -> str:
    transactions_sql = f"SELECT *, 0::DOUBLE AS history_unavailable FROM ({events_sql})"
    return build_features_sql(
        transactions_sql, _ARRIVED_EARLIER.format("h"), "h.received_at, h.message_id"
    )


EVENT_TIMELINESS = f"SELECT message_id, transaction_id, event_timestamp, lag_micros, verdict FROM ({EVENTS_WITH_TIMELINESS})"

DEDUPLICATED_EVENTS = UNIQUE_EVENTS

LIVE_FEATURES = f"""
SELECT transaction_id, event_timestamp, {", ".join(NUMERIC_FEATURES)}
FROM ({_live_features_sql(f"SELECT *, {_PRIOR_RATES} FROM ({UNIQUE_EVENTS})")})
"""

LIVE_LABEL_RATES = label_rates_sql(
    UNIQUE_EVENTS,
    f"""SELECT e.*, is_fraud, first_label.received_at AS labeled_at
        FROM ({UNIQUE_EVENTS}) e JOIN ({UNIQUE_LABELS}) first_label USING (transaction_id)""",
    f"l.labeled_at <= t.received_at AND {_ARRIVED_EARLIER.format('l')}",
)

LIVE_PREDICTIONS = f"""
SELECT {_PREDICTION_COLUMNS} FROM ({bundle_scoring_sql(_live_features_sql(f"SELECT *, {_PRIOR_RATES} FROM ({_NEW_EVENTS})"))})
"""

_OUTAGE_JOIN_CLAUSE = "history_outages ON received_at >= started_at AND received_at < coalesce(ended_at, 'infinity')"
_NON_OUTAGE_FEATURES = _live_features_sql(
    f"SELECT *, {_PRIOR_RATES} FROM ({_NEW_EVENTS}) ANTI JOIN {_OUTAGE_JOIN_CLAUSE}"
)
_OUTAGE_FEATURES = build_features_sql(
    f"SELECT *, {_PRIOR_RATES}, 1::DOUBLE AS history_unavailable FROM ({_NEW_EVENTS}) SEMI JOIN {_OUTAGE_JOIN_CLAUSE}",
    "false",
    "h.message_id",
)

PREDICTIONS_WITH_FAILOVER = f"""
SELECT {_PREDICTION_COLUMNS}, received_at, customer_transactions_24h, merchant_avg_amount_30d
FROM ({bundle_scoring_sql(f"({_NON_OUTAGE_FEATURES}) UNION ALL BY NAME ({_OUTAGE_FEATURES})")})
"""

_MERGED_OUTAGES = """
WITH periods AS (
    SELECT started_at, coalesce(ended_at, 'infinity') AS until FROM history_outages WHERE until > started_at
), starts AS (
    SELECT p.started_at FROM periods p ANTI JOIN periods o ON o.started_at < p.started_at AND o.until >= p.started_at
), ends AS (
    SELECT p.until FROM periods p ANTI JOIN periods o ON o.started_at <= p.until AND o.until > p.until
)
SELECT started_at, min(until) AS until FROM starts JOIN ends ON until > started_at GROUP BY started_at
"""

DECISIONS_CHANGED_BY_OUTAGES = f"""
SELECT started_at, if(isfinite(until), until, NULL) AS ended_at, count(*) AS events,
    count(*) FILTER (is_held) AS held_up, count(*) FILTER (is_missed) AS missed_blocks,
    count(*) FILTER (is_extra) AS extra_blocks, sum(if(is_held, amount, 0)) AS held_up_dollars,
    sum(if(is_missed, amount, 0)) AS missed_blocks_dollars, sum(if(is_extra, amount, 0)) AS extra_blocks_dollars
FROM (
    SELECT transaction_id, amount, s.decision = 'APPROVE' AND d.decision <> 'APPROVE' AS is_held,
        s.decision = 'BLOCK' AND d.decision <> 'BLOCK' AS is_missed,
        s.decision <> 'BLOCK' AND d.decision = 'BLOCK' AS is_extra
    FROM ({LIVE_PREDICTIONS}) s JOIN ({DEGRADED_SCORES}) d USING (transaction_id)
)
JOIN (SELECT transaction_id, received_at FROM ({UNIQUE_EVENTS})) USING (transaction_id)
JOIN ({_MERGED_OUTAGES}) ON received_at >= started_at AND received_at < until
GROUP BY started_at, until
"""

_ALL_LABELS = f"""
SELECT transaction_id, is_fraud, observed_at, label_source, '-infinity'::TIMESTAMPTZ AS labeled_at, false AS is_new
FROM label_ledger
UNION ALL
SELECT transaction_id, is_fraud, observed_at, label_source, received_at, true
FROM ({UNIQUE_LABELS}) ANTI JOIN label_ledger USING (transaction_id)
"""

MERGED_LABEL_LEDGER = f"""
SELECT transaction_id, is_fraud, observed_at, label_source, customer_id, merchant_id, is_new
FROM ({_ALL_LABELS}) JOIN prediction_ledger USING (transaction_id)
"""

LABEL_COUNTS = f"""
SELECT entity, entity_id, count(*) AS labels, count(*) FILTER (is_fraud) AS frauds
FROM (SELECT is_fraud, customer_id AS customer, merchant_id AS merchant FROM ({MERGED_LABEL_LEDGER}))
    UNPIVOT (entity_id FOR entity IN (customer, merchant))
GROUP BY entity, entity_id
"""

_LOOP_LABELS = f"""
FROM ({_ALL_LABELS}) JOIN (
    SELECT transaction_id, customer_id, merchant_id, received_at, message_id FROM ({_NEW_EVENTS})
    UNION ALL SELECT transaction_id, customer_id, merchant_id, '-infinity'::TIMESTAMPTZ, 0 FROM prediction_ledger
) USING (transaction_id)
"""
_LABEL_AVAILABLE_CONDITION = (
    f"l.labeled_at <= t.received_at AND {_ARRIVED_EARLIER.format('l')}"
)
_LOOP_RATES = label_rates_sql(_NEW_EVENTS, _LOOP_LABELS, _LABEL_AVAILABLE_CONDITION)
_LOOP_FEATURES = _live_features_sql(
    f"FROM ({_NEW_EVENTS}) JOIN ({_LOOP_RATES}) USING (transaction_id)"
)
_LABEL_OUTCOMES = f"(SELECT transaction_id, is_fraud FROM ({UNIQUE_LABELS}))"

PREDICTIONS_WITH_FEEDBACK = f"""
SELECT {_PREDICTION_COLUMNS}, customer_confirmed_fraud_rate, merchant_confirmed_fraud_rate, is_fraud
FROM ({bundle_scoring_sql(_LOOP_FEATURES)}) LEFT JOIN {_LABEL_OUTCOMES} USING (transaction_id)
"""

STATE_AFTER_EXPIRY = f"""
WITH scored AS MATERIALIZED ({bundle_scoring_sql(_LOOP_FEATURES)})
FROM (
    SELECT 'snapshot' AS kind, transaction_id AS item_id, received_at + INTERVAL 720 HOURS AS expires_at,
        fraud_probability
    FROM scored
    UNION ALL SELECT 'history', transaction_id, event_timestamp + INTERVAL 744 HOURS, NULL FROM scored
) WHERE expires_at >= '2021-04-12 00:00:00+00'
UNION ALL BY NAME
SELECT 'held_label' AS kind, transaction_id AS item_id
FROM ({UNIQUE_LABELS}) ANTI JOIN prediction_ledger USING (transaction_id) ANTI JOIN scored USING (transaction_id)
UNION ALL BY NAME
SELECT kind, item_id, count(*) AS labels, count(*) FILTER (is_fraud) AS frauds
FROM (SELECT is_fraud, customer_id AS customer, merchant_id AS merchant FROM ({_LOOP_LABELS}))
    UNPIVOT (item_id FOR kind IN (customer, merchant))
GROUP BY kind, item_id
"""

_BACKFILLED_EVENTS = """
SELECT *, '-infinity'::TIMESTAMPTZ AS received_at,
    row_number() OVER (ORDER BY event_timestamp, transaction_id) AS message_id
FROM (
    SELECT * EXCLUDE (is_fraud) FROM card_transactions
    UNION ALL BY NAME SELECT transaction_id, customer_id, merchant_id, event_timestamp, amount FROM prediction_ledger
)
"""
_WARM_START_RATES = label_rates_sql(
    _NEW_EVENTS,
    f"""({_LOOP_LABELS}) UNION ALL BY NAME
        SELECT transaction_id, customer_id, merchant_id, is_fraud = 1 AS is_fraud,
            event_timestamp + INTERVAL 168 HOURS AS matures_at
        FROM card_transactions WHERE card_transactions.is_fraud IS NOT NULL""",
    f"coalesce(l.matures_at <= t.event_timestamp, {_LABEL_AVAILABLE_CONDITION})",
)
_WARM_START_FEATURE_QUERY = _live_features_sql(
    f"FROM ({_NEW_EVENTS}) JOIN ({_WARM_START_RATES}) USING (transaction_id) UNION ALL BY NAME ({_BACKFILLED_EVENTS})"
)

PREDICTIONS_AFTER_BACKFILL = f"""
SELECT transaction_id, {", ".join(WARM_START_FEATURES)}, fraud_probability, decision
FROM ({bundle_scoring_sql(f"FROM ({_WARM_START_FEATURE_QUERY}) WHERE isfinite(received_at)")})
"""


def bundle_comparison_sql(min_labels: int, min_fraud_labels: int) -> str:
    """Build SQL that compares all bundles on the scoring loop's features. Quality metrics require both label minimums."""
    return f"""
    WITH judged AS MATERIALIZED (
        SELECT transaction_id, model_version, round(fraud_probability, 9) AS score, decision, amount, is_fraud,
            decision <> 'APPROVE' AS is_alert,
            CASE decision WHEN 'BLOCK' THEN 1 WHEN 'REVIEW' THEN 0.8 ELSE 0 END AS saved
        FROM ({bundle_scoring_sql(_LOOP_FEATURES, only_current=False)}) LEFT JOIN {_LABEL_OUTCOMES} USING (transaction_id)
    ), versions AS (
        SELECT model_version, row_number() OVER (ORDER BY created_at DESC, model_version DESC) = 1 AS is_current
        FROM model_bundles
    ), served AS (
        SELECT transaction_id, decision AS served FROM judged JOIN versions USING (model_version) WHERE is_current
    ), ranked AS (
        SELECT *, avg(is_fraud::INT) OVER (PARTITION BY model_version ORDER BY score DESC) AS precision_so_far
        FROM judged JOIN served USING (transaction_id)
    ), totals AS (
        SELECT model_version, is_current, count(decision) AS events, count(*) FILTER (decision = 'REVIEW') AS reviews,
            count(*) FILTER (decision = 'BLOCK') AS blocks, count(*) FILTER (decision <> served) AS changed_decisions,
            count(is_fraud) AS labels, count(*) FILTER (is_fraud) AS fraud_labels,
            if(labels >= {min_labels} AND fraud_labels >= {min_fraud_labels}, 'ready', 'insufficient_labels') AS status,
            if(status = 'ready', {{
                precision: coalesce(avg(is_fraud::INT) FILTER (is_alert), 0),
                recall: avg(is_alert::INT) FILTER (is_fraud),
                pr_auc: avg(precision_so_far) FILTER (is_fraud),
                expected_cost: sum(5 * (decision = 'REVIEW')::INT
                    + if(is_fraud, amount * (1 - saved), 25 * (decision = 'BLOCK')::INT)) FILTER (is_fraud IS NOT NULL),
                fraud_dollar_capture: sum(amount * saved) FILTER (is_fraud) / sum(amount) FILTER (is_fraud)
            }}, NULL) AS quality
        FROM versions LEFT JOIN ranked USING (model_version) GROUP BY model_version, is_current
    )
    SELECT * EXCLUDE (quality), quality.* FROM totals
    """


BUNDLE_COMPARISON = bundle_comparison_sql(200, 20)

DRAINED_OUTBOX = """
SELECT outbox_id, topic, message_key, payload_json, coalesce(o.published_at, '2021-04-12 00:00:00+00') AS published_at,
    attempts + (o.published_at IS NULL)::INT AS attempts, created_at, o.published_at IS NULL AS sent_now
FROM outbox_events o
"""

_WINDOWED_PREDICTIONS = """
SELECT *, to_timestamp(60 * (floor(epoch_us(created_at) / 60e6) - unnest(range(5)))) AS window_start
FROM prediction_ledger
"""

DECISION_RATES = f"""
SELECT window_start, decision, count(*) AS decisions, decisions / 300 AS per_second
FROM ({_WINDOWED_PREDICTIONS}) GROUP BY window_start, decision
"""

LATENCY_PERCENTILES = f"""
WITH buckets AS (
    SELECT window_start, request_source, low, high, count(*) AS requests,
        count(*) FILTER (latency_ms <= low AND low > 0) AS below, count(*) FILTER (latency_ms <= high) AS within
    FROM (
        SELECT *, unnest({[0, *LATENCY_BOUNDS_MS[:-1]]}) AS low, unnest({list(LATENCY_BOUNDS_MS)}) AS high
        FROM ({_WINDOWED_PREDICTIONS})
    ) GROUP BY ALL
)
SELECT window_start, request_source, requests,
    coalesce(arg_min(low + (high - low) * (0.95 * requests - below) / (within - below), high)
        FILTER (within >= 0.95 * requests), 1000) / 1000 AS p95_seconds
FROM buckets GROUP BY window_start, request_source, requests
"""

SCORE_DISTRIBUTIONS = f"""
SELECT window_start, upper_bound, count(*) FILTER (fraud_probability <= upper_bound) AS scores,
    scores / 300 AS per_second
FROM (SELECT *, unnest({list(SCORE_BOUNDS)}::DOUBLE[]) AS upper_bound FROM ({_WINDOWED_PREDICTIONS}))
GROUP BY window_start, upper_bound
"""
