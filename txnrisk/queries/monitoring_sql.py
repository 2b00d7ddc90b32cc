"""DuckDB SQL for the monitoring queries."""

from txnrisk.operators.metrics import QUALITY_METRICS
from txnrisk.queries.evaluation_sql import policy_cost_sql, quality_metrics_sql
from txnrisk.queries.features_sql import FEATURE_TABLE
from txnrisk.schemas import NUMERIC_FEATURES

_PERIOD_FLAGS = "event_timestamp < '2020-01-01 00:00:00+00' AS early, event_timestamp >= '2020-07-01 00:00:00+00' AS late"

NUMERIC_DRIFT = f"""
WITH observed AS MATERIALIZED (
    SELECT feature, round(reading, 9) + 0 AS reading, {_PERIOD_FLAGS}
    FROM ({FEATURE_TABLE}) UNPIVOT (reading FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
), cut AS MATERIALIZED (
    SELECT feature, list_sort(list(DISTINCT
        sorted[tenths // 10 + 1]
        + (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) * (tenths % 10 / 10))) AS edges
    FROM (
        SELECT feature, sorted, unnest(range(11)) * (len(sorted) - 1) AS tenths
        FROM (SELECT feature, list_sort(list(reading)) AS sorted FROM observed WHERE early GROUP BY feature)
    ) GROUP BY feature
), binned AS (
    SELECT feature, len(edges) AS edge_count, len(list_filter(edges[2:-2], lambda edge: reading >= edge)) AS bin_no,
        count(*) FILTER (early) AS before, count(*) FILTER (late) AS after
    FROM observed LEFT JOIN cut USING (feature) GROUP BY ALL
), measured AS (
    SELECT feature, sum(before) > 0 AND sum(after) > 0 AS comparable,
        if(comparable, max(edge_count), NULL)::INT AS edge_count, if(comparable, sum((a - e) * ln(a / e)), NULL) AS psi
    FROM (
        SELECT *, greatest(before / nullif(sum(before) OVER whole, 0), 1e-6) AS e,
            greatest(after / nullif(sum(after) OVER whole, 0), 1e-6) AS a
        FROM binned WINDOW whole AS (PARTITION BY feature)
    ) GROUP BY feature
)
SELECT feature, edge_count, psi, row_number() OVER (ORDER BY round(psi, 9) DESC, feature)::INT AS rank_no FROM measured
"""

CATEGORICAL_DRIFT = f"""
WITH shares AS (
    SELECT feature, reading,
        count(reading) FILTER (early) / nullif(sum(count(reading) FILTER (early)) OVER (PARTITION BY feature), 0) AS p,
        count(reading) FILTER (late) / nullif(sum(count(reading) FILTER (late)) OVER (PARTITION BY feature), 0) AS q
    FROM (SELECT merchant_category, customer_state, {_PERIOD_FLAGS} FROM card_transactions)
        UNPIVOT INCLUDE NULLS (reading FOR feature IN (merchant_category, customer_state))
    GROUP BY feature, reading
)
SELECT feature, count(*) FILTER (p > 0 OR q > 0) AS distinct_values,
    sum(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2 AS js_divergence
FROM shares GROUP BY feature
"""

DRIFT_REPORT = f"""
SELECT *, CASE
    WHEN bool_or(measure = 'psi' AND drift_value >= 0.2 AND NOT is_maturing) OVER () THEN 'critical'
    WHEN bool_or(drift_value >= 0.1 AND NOT is_maturing) OVER () THEN 'warning' ELSE 'stable' END AS status
FROM (
    SELECT *, feature LIKE '%confirmed_fraud_rate' OR feature LIKE '%cold_start' AS is_maturing
    FROM (
        SELECT feature, 'psi' AS measure, psi AS drift_value FROM ({NUMERIC_DRIFT})
        UNION ALL SELECT feature, 'js', js_divergence FROM ({CATEGORICAL_DRIFT})
    )
)
"""

_LABELED_PREDICTIONS = """
SELECT model_version, amount, fraud_probability AS score, is_fraud::INT AS is_fraud,
    coalesce(review_threshold, 0.30) AS review_threshold, block_threshold
FROM prediction_ledger JOIN label_ledger USING (transaction_id) LEFT JOIN model_bundles USING (model_version)
"""
_METRICS_IF_READY = ", ".join(
    f"""if(status = 'ready', "{name}", NULL) AS "{name}" """ for name in QUALITY_METRICS
)

LABELED_PERFORMANCE = f"""
SELECT model_version, if(transactions >= 200 AND frauds >= 20, 'ready', 'insufficient_labels') AS status,
    coalesce(transactions, 0) AS labels, coalesce(frauds, 0) AS fraud_labels, {_METRICS_IF_READY}
FROM (SELECT DISTINCT model_version FROM prediction_ledger)
LEFT JOIN ({quality_metrics_sql(_LABELED_PREDICTIONS, "model_version")}) USING (model_version)
"""

RETRAINING_SIGNALS = f"""
WITH ready AS MATERIALIZED (
    SELECT model_version, pr_auc, expected_cost / labels AS cost, test_metrics
    FROM ({LABELED_PERFORMANCE}) JOIN ({policy_cost_sql(_LABELED_PREDICTIONS, "model_version")}) USING (model_version)
    JOIN model_bundles USING (model_version) WHERE status = 'ready'
), signals(model_version, trigger_name, observed_value, limit_value) AS (
    SELECT (SELECT model_version FROM model_bundles ORDER BY created_at DESC, model_version DESC LIMIT 1),
        'critical_drift', max(drift_value), 0.2::DOUBLE
    FROM ({DRIFT_REPORT}) WHERE measure = 'psi' AND NOT is_maturing
    UNION ALL SELECT model_version, 'pr_auc_drop', pr_auc, 0.90 * test_metrics.pr_auc FROM ready
    UNION ALL SELECT model_version, 'cost_increase', cost, 1.15 * test_metrics.cost_per_transaction FROM ready
)
SELECT *, 'awaiting_human_approval' AS status, false AS automatic_promotion
FROM signals WHERE if(trigger_name = 'pr_auc_drop', observed_value <= limit_value, observed_value >= limit_value)
"""
