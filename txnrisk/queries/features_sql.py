"""DuckDB reference SQL for the feature queries. Lookback windows are written as explicit self-joins."""

from txnrisk.schemas import FEATURE_TABLE_COLUMNS


def _distance_to_merchant_sql(lat: str, lon: str) -> str:
    return f"""coalesce(2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(merchant_latitude - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(merchant_latitude))
        * pow(sin(radians(merchant_longitude - {lon}) / 2), 2))), 0)"""


def build_features_sql(
    transactions_sql: str, history_condition: str, tiebreaker: str
) -> str:
    """Build SQL that adds all features except the fraud rates and `history_unavailable` to each transaction.

    `history_condition` is the join predicate that is true when row `h` belongs to the history of row `t`.
    `tiebreaker` orders history rows that share a timestamp.
    """

    def history_join_sql(entity: str) -> str:
        return f"""
            SELECT t.transaction_id AS id, h.amount, h.merchant_id, h.merchant_latitude, h.merchant_longitude,
                (t.micros - h.micros) / 1e6 AS age, (h.micros, {tiebreaker}) AS place
            FROM payments t JOIN payments h ON t.{entity}_id = h.{entity}_id
                AND h.micros BETWEEN t.micros - 2592000000000 AND t.micros AND {history_condition}"""

    return f"""
    WITH payments AS MATERIALIZED (
        SELECT *, epoch_us(event_timestamp) AS micros, timezone('UTC', event_timestamp) AS utc FROM ({transactions_sql})
    ), of_customer AS (
        SELECT id, avg(amount) FILTER (age <= 604800) AS mean_7d, avg(amount) AS mean_30d,
            count(*) FILTER (age <= 300) AS n_5m, count(*) FILTER (age <= 1800) AS n_30m,
            count(*) FILTER (age <= 3600) AS n_1h, count(*) FILTER (age <= 86400) AS n_24h,
            fsum(amount) FILTER (age <= 3600) AS spent, count(DISTINCT merchant_id) FILTER (age <= 3600) AS visited,
            min(age) AS gap, arg_max(merchant_latitude, place) AS lat, arg_max(merchant_longitude, place) AS lon
        FROM ({history_join_sql("customer")}) GROUP BY id
    ), of_merchant AS (
        SELECT id, count(*) FILTER (age <= 86400) AS n_24h, avg(amount) AS mean_30d
        FROM ({history_join_sql("merchant")}) GROUP BY id
    )
    SELECT t.*, ln(1 + amount) AS log_amount,
        sin(2 * pi() * (hour(utc) + minute(utc) / 60) / 24) AS hour_sin,
        cos(2 * pi() * (hour(utc) + minute(utc) / 60) / 24) AS hour_cos,
        sin(2 * pi() * (isodow(utc) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(utc) - 1) / 7) AS weekday_cos,
        (isodow(utc) >= 6)::DOUBLE AS is_weekend,
        {_distance_to_merchant_sql("customer_home_latitude", "customer_home_longitude")} AS home_merchant_distance_km,
        ln(1 + coalesce(city_population, 0)::DOUBLE) AS log_city_population,
        coalesce(c.mean_7d, amount) AS customer_avg_amount_7d, coalesce(c.mean_30d, amount) AS customer_avg_amount_30d,
        amount / greatest(customer_avg_amount_30d, 0.01) AS amount_vs_customer_avg_30d,
        coalesce(c.n_5m, 0)::DOUBLE AS customer_transactions_5m,
        coalesce(c.n_30m, 0)::DOUBLE AS customer_transactions_30m,
        coalesce(c.n_1h, 0)::DOUBLE AS customer_transactions_1h,
        coalesce(c.n_24h, 0)::DOUBLE AS customer_transactions_24h,
        coalesce(c.spent, 0) AS customer_amount_1h, coalesce(c.visited, 0)::DOUBLE AS customer_unique_merchants_1h,
        coalesce(c.gap, 0) AS time_since_previous_seconds,
        {_distance_to_merchant_sql("c.lat", "c.lon")} AS distance_from_previous_km,
        if(c.gap > 0, distance_from_previous_km / (c.gap / 3600), 0) AS travel_speed_kmh,
        (distance_from_previous_km >= 500 AND travel_speed_kmh >= 900)::DOUBLE AS impossible_travel_flag,
        coalesce(m.n_24h, 0)::DOUBLE AS merchant_transactions_24h,
        coalesce(m.mean_30d, amount) AS merchant_avg_amount_30d,
        (c.id IS NULL)::DOUBLE AS customer_cold_start, (m.id IS NULL)::DOUBLE AS merchant_cold_start
    FROM payments t
    LEFT JOIN of_customer c ON c.id = t.transaction_id LEFT JOIN of_merchant m ON m.id = t.transaction_id
    """


_TRANSACTIONS_WITH_FRAUD_RATES = """
SELECT *, 0::DOUBLE AS history_unavailable,
    (coalesce(sum(is_fraud) OVER c, 0) + 1) / (count(is_fraud) OVER c + 200) AS customer_confirmed_fraud_rate,
    (coalesce(sum(is_fraud) OVER m, 0) + 1) / (count(is_fraud) OVER m + 200) AS merchant_confirmed_fraud_rate
FROM card_transactions
WINDOW c AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 604800000000 PRECEDING),
       m AS (PARTITION BY merchant_id ORDER BY epoch_us(event_timestamp)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 604800000000 PRECEDING)
"""
_FEATURES = build_features_sql(
    _TRANSACTIONS_WITH_FRAUD_RATES,
    "(h.micros < t.micros OR h.transaction_id < t.transaction_id)",
    "h.transaction_id",
)

FEATURE_TABLE = f"SELECT {', '.join(FEATURE_TABLE_COLUMNS)} FROM ({_FEATURES})"

FEATURE_TABLE_INCREMENT = (
    f"SELECT * FROM ({FEATURE_TABLE}) WHERE event_timestamp >= '2020-12-01 00:00:00+00'"
)

CONTEXT_FEATURES = f"""
SELECT transaction_id, amount, log_amount, hour_sin, hour_cos, weekday_sin, weekday_cos, is_weekend,
    home_merchant_distance_km, log_city_population
FROM ({_FEATURES})
"""

CUSTOMER_VELOCITY = f"""
SELECT transaction_id, customer_transactions_5m, customer_transactions_30m, customer_transactions_1h,
    customer_transactions_24h, customer_amount_1h
FROM ({_FEATURES})
"""

CUSTOMER_DISTINCT_MERCHANTS = (
    f"SELECT transaction_id, customer_unique_merchants_1h FROM ({_FEATURES})"
)

CUSTOMER_BASELINES = f"""
SELECT transaction_id, customer_avg_amount_7d, customer_avg_amount_30d, amount_vs_customer_avg_30d FROM ({_FEATURES})
"""

TRAVEL_FEATURES = f"""
SELECT transaction_id, time_since_previous_seconds, distance_from_previous_km, travel_speed_kmh, impossible_travel_flag
FROM ({_FEATURES})
"""

MERCHANT_ACTIVITY = f"SELECT transaction_id, merchant_transactions_24h, merchant_avg_amount_30d FROM ({_FEATURES})"

COLD_START_FLAGS = f"SELECT transaction_id, customer_cold_start, merchant_cold_start FROM ({_FEATURES})"

DELAYED_FRAUD_RATES = f"""
SELECT transaction_id, customer_confirmed_fraud_rate, merchant_confirmed_fraud_rate FROM ({_TRANSACTIONS_WITH_FRAUD_RATES})
"""
