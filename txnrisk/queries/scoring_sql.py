"""Scoring queries in DuckDB SQL. The forest's trees are traversed with a recursive CTE."""

from txnrisk.queries.features_sql import FEATURE_TABLE
from txnrisk.schemas import NUMERIC_FEATURES

_REASON_CODES_EXPR = """
list_transform(list_reverse_sort(list_filter([
    {strength: round(amount_vs_customer_avg_30d, 9), code: 'AMOUNT_ABOVE_CUSTOMER_BASELINE'},
    {strength: round(customer_transactions_30m / 3, 9), code: 'HIGH_TRANSACTION_VELOCITY'},
    {strength: round(travel_speed_kmh / 900, 9), code: 'IMPOSSIBLE_TRAVEL'},
    {strength: round(100 * merchant_confirmed_fraud_rate, 9), code: 'ELEVATED_MERCHANT_RISK'},
    {strength: round(100 * customer_confirmed_fraud_rate, 9), code: 'CONFIRMED_CUSTOMER_HISTORY'},
    {strength: round(10 * history_unavailable, 9), code: 'ONLINE_HISTORY_UNAVAILABLE'}
], lambda reason: reason.strength >= 1))[:4], lambda reason: reason.code)
"""
_RISK_AND_REASON_COLUMNS = f"""
CASE decision WHEN 'BLOCK' THEN 'HIGH' WHEN 'REVIEW' THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
CASE WHEN decision = 'APPROVE' THEN [] ELSE {_REASON_CODES_EXPR} END AS reason_codes
"""


def bundle_scoring_sql(features_query: str, only_current: bool = True) -> str:
    """Build a query that scores feature rows with the latest model bundle, or with every bundle.

    The query adds the scores, decision, reason codes, versions and review threshold to each row.
    """
    return f"""
    WITH RECURSIVE bundle AS MATERIALIZED (
        SELECT * FROM model_bundles ORDER BY created_at DESC, model_version DESC {"LIMIT 1" * only_current}
    ), tree_nodes AS MATERIALIZED (
        SELECT *, list_position({list(NUMERIC_FEATURES)}, feature) AS feature_no
        FROM (SELECT model_version AS version, unnest(nodes, recursive := true) FROM bundle)
        LEFT JOIN (SELECT model_version AS version, unnest(encoder, recursive := true) FROM bundle)
            USING (version, input_name)
    ), featured AS MATERIALIZED (
        SELECT *, [{", ".join(NUMERIC_FEATURES)}] AS numbers FROM ({features_query})
    ), walk(transaction_id, version, tree_no, node_no) AS (
        SELECT transaction_id, version, tree_no, 0 FROM featured, (FROM tree_nodes WHERE node_no = 0)
        UNION ALL
        SELECT transaction_id, version, tree_no, if(
            CASE feature WHEN 'merchant_category' THEN (merchant_category = category)::INT
                 WHEN 'customer_state' THEN (coalesce(customer_state, 'NA') = category)::INT
                 ELSE numbers[feature_no] END / divisor <= threshold, left_no, right_no)
        FROM walk JOIN tree_nodes USING (version, tree_no, node_no) JOIN featured USING (transaction_id)
        WHERE left_no IS NOT NULL
    ), voted AS (
        SELECT transaction_id, version, avg(fraud_share ORDER BY tree_no) AS raw_score,
            least(greatest(raw_score, 0.000001), 0.999999) AS clipped
        FROM walk JOIN tree_nodes USING (version, tree_no, node_no) GROUP BY transaction_id, version
    ), bracketed AS (
        SELECT *,
            list_filter(b.knots, lambda knot: knot.raw_score <= clipped)[-1] AS below,
            list_filter(b.knots, lambda knot: knot.raw_score > clipped)[1] AS above
        FROM voted
        JOIN (SELECT slim AS b FROM (SELECT * EXCLUDE (nodes, encoder) FROM bundle) slim) ON b.model_version = version
    ), decided AS (
        SELECT featured.*, raw_score, b.model_version, b.threshold_version, b.review_threshold,
            coalesce(below.probability + (above.probability - below.probability) * (clipped - below.raw_score)
                / (above.raw_score - below.raw_score), below.probability, above.probability) AS fraud_probability,
            CASE WHEN fraud_probability >= b.block_threshold THEN 'BLOCK'
                 WHEN fraud_probability >= b.review_threshold OR history_unavailable = 1 THEN 'REVIEW'
                 ELSE 'APPROVE' END AS decision
        FROM bracketed JOIN featured USING (transaction_id)
    )
    SELECT *, {_RISK_AND_REASON_COLUMNS} FROM decided
    """


REASON_CODES = f"SELECT transaction_id, {_REASON_CODES_EXPR} AS reason_codes FROM ({FEATURE_TABLE})"

RULE_DECISIONS = f"""
SELECT transaction_id, rule_score, risk_level, decision, reason_codes
FROM (
    SELECT *, {_RISK_AND_REASON_COLUMNS}
    FROM (
        SELECT *, 1 / (1 + exp(4 - 0.65 * ln(1 + amount_vs_customer_avg_30d) - 1.5 * impossible_travel_flag
                - 0.20 * least(customer_transactions_30m, 10) - 80 * merchant_confirmed_fraud_rate)) AS rule_score,
            CASE WHEN rule_score >= 0.75 THEN 'BLOCK' WHEN rule_score >= 0.30 THEN 'REVIEW'
                 ELSE 'APPROVE' END AS decision
        FROM ({FEATURE_TABLE})
    )
)
"""

BUNDLE_SCORES = f"""
SELECT transaction_id, raw_score, fraud_probability, risk_level, decision, reason_codes, model_version,
    threshold_version
FROM ({bundle_scoring_sql(FEATURE_TABLE)})
"""

SEGMENT_PERFORMANCE = f"""
WITH members AS (
    SELECT is_fraud, round(fraud_probability, 9) AS score, score >= review_threshold AS alerted,
        merchant_category, coalesce(customer_state, 'NA') AS customer_state,
        CASE WHEN amount <= 25 THEN '0-25' WHEN amount <= 75 THEN '25-75' WHEN amount <= 200 THEN '75-200'
             WHEN amount <= 500 THEN '200-500' WHEN amount <= 2000 THEN '500-2000' ELSE '2000+' END AS amount_bucket,
        ['00-05', '06-11', '12-17', '18-23'][1 + hour(timezone('UTC', event_timestamp)) // 6] AS hour_bucket
    FROM ({bundle_scoring_sql(FEATURE_TABLE)})
    WHERE is_fraud IS NOT NULL
        AND event_timestamp >= '2020-07-01 00:00:00+00' AND event_timestamp < '2021-01-01 00:00:00+00'
), ranked AS (
    SELECT *, avg(is_fraud) OVER (PARTITION BY segment_feature, segment_value ORDER BY score DESC) AS precision_here
    FROM members UNPIVOT (
        segment_value FOR segment_feature IN (merchant_category, customer_state, amount_bucket, hour_bucket))
)
SELECT segment_feature, segment_value, count(*) AS transactions, sum(is_fraud)::BIGINT AS frauds,
    avg(is_fraud) AS fraud_rate, transactions >= 1000 AND frauds >= 10 AS minimum_support_met,
    if(frauds >= 2, avg(precision_here) FILTER (is_fraud = 1), NULL) AS pr_auc,
    if(frauds >= 2, coalesce(avg(is_fraud) FILTER (alerted), 0), NULL) AS "precision",
    if(frauds >= 2, avg(alerted::INT) FILTER (is_fraud = 1), NULL) AS recall
FROM ranked GROUP BY segment_feature, segment_value
"""
