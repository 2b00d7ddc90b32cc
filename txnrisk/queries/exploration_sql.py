"""DuckDB reference SQL for the exploration queries."""

FRAUD_BY_DIMENSION = """
SELECT dimension, dimension_value, count(*) AS transactions, avg(is_fraud) AS fraud_rate
FROM (
    SELECT is_fraud,
        hour(timezone('UTC', event_timestamp))::VARCHAR AS "hour",
        isodow(timezone('UTC', event_timestamp))::VARCHAR AS weekday,
        merchant_category, coalesce(customer_state, 'NA') AS customer_state,
        CASE WHEN amount <= 10 THEN '(-inf, 10]' WHEN amount <= 25 THEN '(10, 25]'
             WHEN amount <= 50 THEN '(25, 50]' WHEN amount <= 100 THEN '(50, 100]'
             WHEN amount <= 250 THEN '(100, 250]' WHEN amount <= 500 THEN '(250, 500]'
             WHEN amount <= 1000 THEN '(500, 1000]' ELSE '(1000, inf]' END AS amount_bucket
    FROM card_transactions
) UNPIVOT (dimension_value FOR dimension IN ("hour", weekday, merchant_category, customer_state, amount_bucket))
GROUP BY ALL
"""

DATASET_SUMMARY = """
SELECT count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(*) FILTER (is_fraud = 0) AS legitimate_rows, count(*) FILTER (is_fraud IS NULL) AS unlabeled_rows,
    avg(is_fraud) AS fraud_rate,
    coalesce(fsum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
    coalesce(fsum(amount) FILTER (is_fraud = 0), 0) AS legitimate_amount,
    coalesce(fsum(amount), 0) AS total_amount,
    count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants,
    min(event_timestamp) AS minimum_timestamp, max(event_timestamp) AS maximum_timestamp
FROM card_transactions
"""

AMOUNT_HISTOGRAM = """
WITH capped AS (
    SELECT is_fraud, least(amount, 1000)::DECIMAL(18, 9) AS amount FROM card_transactions WHERE is_fraud IS NOT NULL
), bins AS (
    SELECT *, unnest(range(if(span > 0, 60, 1)))::INT AS bin_no
    FROM (SELECT is_fraud, min(amount) AS low, max(amount) - low AS span, count(*) AS size FROM capped GROUP BY 1)
), counted AS (
    SELECT *, (
        SELECT count(*) FROM capped c
        WHERE c.is_fraud = bins.is_fraud AND (amount - low) * 60 >= span * bin_no
            AND ((amount - low) * 60 < span * (bin_no + 1) OR bin_no = 59 OR span = 0)) AS transactions
    FROM bins
)
SELECT is_fraud, bin_no, low + span * bin_no / 60 AS bin_low, low + span * (bin_no + 1) / 60 AS bin_high,
    transactions, transactions / (size * nullif(span, 0) / 60) AS density
FROM counted
"""

CATEGORY_FRAUD_RANKING = """
SELECT merchant_category, count(*) AS transactions, avg(is_fraud) AS fraud_rate,
    row_number() OVER (ORDER BY avg(is_fraud) DESC NULLS LAST, merchant_category)::INT AS rank_no
FROM card_transactions GROUP BY merchant_category
"""

EARLIEST_TRANSACTIONS = """
SELECT transaction_id, row_number() OVER (ORDER BY event_timestamp, transaction_id)::INT AS position_no,
    event_timestamp, customer_id, merchant_id, amount
FROM card_transactions QUALIFY position_no <= 1000
"""

CHRONOLOGICAL_SPLITS = """
SELECT transaction_id,
    CASE WHEN utc >= '2020-07-01' THEN 'test' WHEN utc >= '2020-06-01' THEN 'threshold'
         WHEN utc >= '2020-04-01' THEN 'calibration' WHEN utc >= '2020-01-01' THEN 'tune'
         ELSE 'train' END AS split_name,
    event_timestamp, is_fraud
FROM (SELECT *, timezone('UTC', event_timestamp) AS utc FROM card_transactions)
WHERE year(utc) IN (2019, 2020)
"""
