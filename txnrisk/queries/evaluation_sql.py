"""DuckDB reference SQL for the evaluation queries. The threshold grid rescans all rows for every threshold pair."""

_VALID_SCORES = """
SELECT *, 0.30::DOUBLE AS review_threshold, 0.75::DOUBLE AS block_threshold
FROM backtest_scores WHERE score IS NOT NULL AND is_fraud IS NOT NULL
"""


def quality_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for all quality metrics per group. Input rows need `score`, `is_fraud` and `review_threshold`."""
    return f"""
    SELECT {group_by}, count(*) AS transactions, sum(is_fraud)::BIGINT AS frauds,
        count(*) FILTER (is_fraud = 1 AND alerted) AS true_positives,
        count(*) FILTER (is_fraud = 0 AND NOT alerted) AS true_negatives,
        count(*) FILTER (is_fraud = 0 AND alerted) AS false_positives,
        count(*) FILTER (is_fraud = 1 AND NOT alerted) AS false_negatives,
        coalesce(avg(is_fraud) FILTER (alerted), 0) AS "precision",
        coalesce(avg(alerted::INT) FILTER (is_fraud = 1), 0) AS recall,
        coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1,
        coalesce(avg(alerted::INT) FILTER (is_fraud = 0), 0) AS false_positive_rate,
        coalesce(avg(1 - alerted::INT) FILTER (is_fraud = 1), 0) AS false_negative_rate,
        avg(pow(score - is_fraud, 2)) AS brier_score,
        coalesce(avg(precision_here) FILTER (is_fraud = 1), 0) AS pr_auc,
        (avg(mid_rank) FILTER (is_fraud = 1) - (frauds + 1) / 2) / nullif(transactions - frauds, 0) AS roc_auc,
        avg(abs(bin_gap)) AS expected_calibration_error
    FROM (
        SELECT *, score >= review_threshold AS alerted,
            avg(is_fraud) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
            avg(is_fraud - score) OVER (PARTITION BY {group_by}, bin_no) AS bin_gap
        FROM (SELECT *, len(list_filter(range(1, 10), lambda i: score >= i * 0.1::DOUBLE)) AS bin_no FROM ({scores_sql}))
        WINDOW rising AS (PARTITION BY {group_by} ORDER BY score)
    ) GROUP BY {group_by}
    """


def policy_cost_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for the policy metrics per group. Scored input rows need `review_threshold` and `block_threshold`."""
    return f"""
    SELECT {group_by},
        fsum(CASE WHEN blocked THEN 25 * (1 - is_fraud) WHEN reviewed THEN 5 + 0.2 * loss ELSE loss END)
            AS expected_cost,
        avg(reviewed::INT) AS review_rate, avg(blocked::INT) AS block_rate,
        coalesce(fsum(saved) / nullif(fsum(loss), 0), 0) AS fraud_dollar_capture, fsum(saved) AS fraud_dollars_captured,
        round(review_rate, 9) <= 0.05 AND round(block_rate, 9) <= 0.01
            AND round(fraud_dollar_capture, 9) >= 0.8 AS feasible
    FROM (
        SELECT *, score >= block_threshold AS blocked, score >= review_threshold AND NOT blocked AS reviewed,
            is_fraud * amount AS loss, CASE WHEN blocked THEN loss WHEN reviewed THEN 0.8 * loss ELSE 0 END AS saved
        FROM ({scores_sql})
    ) GROUP BY {group_by}
    """


_QUALITY_METRICS_QUERY = quality_metrics_sql(_VALID_SCORES, "model_name, split_name")

CLASSIFICATION_METRICS = f"""
SELECT * EXCLUDE (transactions, frauds, pr_auc, roc_auc, expected_calibration_error) FROM ({_QUALITY_METRICS_QUERY})
"""

RANKING_METRICS = f"SELECT model_name, split_name, transactions, frauds, pr_auc, roc_auc FROM ({_QUALITY_METRICS_QUERY})"

CALIBRATION_ERROR = f"SELECT model_name, split_name, transactions, expected_calibration_error FROM ({_QUALITY_METRICS_QUERY})"

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT model_name, score, count(*) OVER above AS alerts, (sum(is_fraud) OVER above)::BIGINT AS true_positives,
    true_positives / alerts AS "precision",
    true_positives / nullif(sum(is_fraud) OVER (PARTITION BY model_name), 0) AS recall
FROM ({_VALID_SCORES}) WHERE split_name = 'test'
WINDOW above AS (PARTITION BY model_name ORDER BY score DESC)
"""

RELIABILITY_TABLE = f"""
SELECT model_name, len(list_filter(range(1, 10), lambda i: score > i / 10))::INT AS bin_no,
    count(*) AS transactions, avg(score) AS mean_score, avg(is_fraud) AS observed_rate
FROM ({_VALID_SCORES}) WHERE split_name = 'test' GROUP BY ALL
"""

POLICY_COST = policy_cost_sql(_VALID_SCORES, "model_name, split_name")

_SCORES_BY_THRESHOLD_PAIR = f"""
WITH held AS (
    SELECT model_name, score, is_fraud, amount FROM ({_VALID_SCORES}) WHERE split_name = 'threshold'
), candidates AS (
    SELECT model_name, threshold, row_number() OVER (PARTITION BY model_name ORDER BY threshold)::INT AS place
    FROM (
        SELECT DISTINCT model_name, round(unnest(choices), 12) AS threshold
        FROM (
            SELECT model_name, quantile_cont(score, {[0.5 + 0.499 * step / 24 for step in range(25)]}::DOUBLE[])
                || list_transform(range(25), lambda step: 0.01 + 0.98 * step / 24) || [0.30, 0.75] AS choices
            FROM held GROUP BY model_name
        )
    )
)
SELECT held.*, r.place AS review_rank, b.place AS block_rank,
    r.threshold AS review_threshold, b.threshold AS block_threshold
FROM candidates r JOIN candidates b USING (model_name) JOIN held USING (model_name) WHERE r.place < b.place
"""

THRESHOLD_GRID = policy_cost_sql(
    _SCORES_BY_THRESHOLD_PAIR,
    "model_name, review_rank, block_rank, review_threshold, block_threshold",
)

BEST_POLICY = f"""
SELECT model_name, ['feasible', 'within_volume', 'all'][tier] AS pool,
    * EXCLUDE (model_name, tier, review_rank, block_rank)
FROM (
    SELECT *, CASE WHEN feasible THEN 1 WHEN round(review_rate, 9) <= 0.05 AND round(block_rate, 9) <= 0.01 THEN 2
        ELSE 3 END AS tier
    FROM ({THRESHOLD_GRID})
)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tier, round(expected_cost, 3), round(review_rate, 9),
    round(fraud_dollar_capture, 9) DESC, review_threshold, block_threshold) = 1
"""

POLICY_FRONTIER = f"""
SELECT * EXCLUDE (block_rank, fraud_dollars_captured, feasible) FROM ({THRESHOLD_GRID}) WHERE feasible
QUALIFY row_number() OVER (PARTITION BY model_name, review_rank ORDER BY round(expected_cost, 3), block_threshold) = 1
"""

_TUNE_QUALITY = f"SELECT model_name, pr_auc AS tune_pr_auc FROM ({_QUALITY_METRICS_QUERY}) WHERE split_name = 'tune'"
_BASELINE_GATE_COLUMNS = """
    tune_pr_auc >= 1.02 * max(tune_pr_auc) FILTER (model_name = 'logistic_regression') OVER () AS ranks_better,
    expected_cost::DECIMAL(18, 3)
        <= 0.98 * max(expected_cost::DECIMAL(18, 3)) FILTER (model_name = 'logistic_regression') OVER () AS costs_less,
    coalesce(feasible AND ranks_better AND costs_less AND model_name <> 'logistic_regression', false) AS beats_baseline
"""

PROMOTION_GATES = f"""
SELECT model_name, tune_pr_auc, expected_cost, feasible, expected_calibration_error,
    list_where(['feasibility', 'pr_auc', 'cost', 'calibration'],
        [NOT feasible, NOT ranks_better, NOT costs_less, expected_calibration_error > 0.03]) AS failed_gates,
    len(failed_gates) = 0 AS accepted
FROM (SELECT *, {_BASELINE_GATE_COLUMNS} FROM ({BEST_POLICY}) JOIN ({_TUNE_QUALITY}) USING (model_name))
JOIN (SELECT * FROM ({CALIBRATION_ERROR}) WHERE split_name = 'threshold') USING (model_name)
WHERE model_name <> 'logistic_regression' AND ranks_better IS NOT NULL
"""

CHAMPION_SELECTION = f"""
WITH considered AS MATERIALIZED (
    SELECT *, {_BASELINE_GATE_COLUMNS}
    FROM ({BEST_POLICY}) JOIN ({_TUNE_QUALITY}) USING (model_name)
    JOIN (SELECT model_name, list_order FROM candidate_models) USING (model_name)
), champion AS MATERIALIZED (
    SELECT model_name, (SELECT count(*) FROM considered WHERE beats_baseline)::INT AS accepted_challengers,
        tune_pr_auc, expected_cost AS selection_cost, review_threshold, block_threshold
    FROM considered WHERE beats_baseline OR model_name = 'logistic_regression'
    ORDER BY beats_baseline DESC, round(expected_cost, 3), list_order LIMIT 1
), tested AS (
    SELECT * FROM backtest_scores JOIN champion USING (model_name)
    WHERE split_name = 'test' AND score IS NOT NULL AND is_fraud IS NOT NULL
)
SELECT champion.*, pr_auc AS test_pr_auc, expected_cost AS test_cost
FROM champion
LEFT JOIN ({quality_metrics_sql("FROM tested", "model_name")}) USING (model_name)
LEFT JOIN ({policy_cost_sql("FROM tested", "model_name")}) USING (model_name)
"""

SELECTION_AUDIT = f"""
WITH matched AS (
    SELECT c.model_name, c.list_order, g.* EXCLUDE (model_name)
    FROM candidate_models c LEFT JOIN ({THRESHOLD_GRID}) g ON c.model_name = g.model_name
        AND abs(c.review_threshold - g.review_threshold) < 1e-12 AND abs(c.block_threshold - g.block_threshold) < 1e-12
    QUALIFY row_number() OVER (PARTITION BY c.model_name ORDER BY review_rank, block_rank) = 1
)
SELECT model_name, review_rank IS NOT NULL AS on_grid, tune_pr_auc, expected_cost, review_rate, block_rate,
    fraud_dollar_capture, feasible, beats_baseline AS accepted,
    model_name = coalesce(arg_min(model_name, (round(expected_cost, 3), list_order)) FILTER (beats_baseline) OVER (),
        'logistic_regression') AS is_champion
FROM (SELECT *, {_BASELINE_GATE_COLUMNS} FROM matched LEFT JOIN ({_TUNE_QUALITY}) USING (model_name))
"""
