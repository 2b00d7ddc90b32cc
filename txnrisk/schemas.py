"""Column names and schemas shared by tables, messages and models."""

# The merchant categories of stored transactions. Live events may also use "other".
CATEGORIES = (
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
)

# The columns expected in a raw card transaction file.
RAW_COLUMNS = (
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "trans_num",
    "unix_time",
    "merch_lat",
    "merch_long",
    "is_fraud",
)

# The numeric model features. Their order is hashed into every model bundle.
NUMERIC_FEATURES = (
    "amount",
    "log_amount",
    "hour_sin",
    "hour_cos",
    "weekday_sin",
    "weekday_cos",
    "is_weekend",
    "home_merchant_distance_km",
    "log_city_population",
    "customer_avg_amount_7d",
    "customer_avg_amount_30d",
    "amount_vs_customer_avg_30d",
    "customer_transactions_5m",
    "customer_transactions_30m",
    "customer_transactions_1h",
    "customer_transactions_24h",
    "customer_amount_1h",
    "customer_unique_merchants_1h",
    "time_since_previous_seconds",
    "distance_from_previous_km",
    "travel_speed_kmh",
    "impossible_travel_flag",
    "customer_confirmed_fraud_rate",
    "merchant_transactions_24h",
    "merchant_avg_amount_30d",
    "merchant_confirmed_fraud_rate",
    "customer_cold_start",
    "merchant_cold_start",
    "history_unavailable",
)
CATEGORICAL_FEATURES = ("merchant_category", "customer_state")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
FEATURE_TABLE_COLUMNS = (
    "transaction_id",
    "event_timestamp",
    *CATEGORICAL_FEATURES,
    "is_fraud",
    *NUMERIC_FEATURES,
)

# The features that best indicate whether history was available when an event was scored.
WARM_START_FEATURES = (
    "customer_transactions_24h",
    "customer_avg_amount_30d",
    "time_since_previous_seconds",
    "impossible_travel_flag",
    "customer_confirmed_fraud_rate",
    "merchant_transactions_24h",
    "merchant_avg_amount_30d",
    "merchant_confirmed_fraud_rate",
    "customer_cold_start",
    "merchant_cold_start",
)

# The entity types whose transaction history is tracked; each is keyed by an `<entity>_id` column.
ENTITIES = ("customer", "merchant")

UNKNOWN_STATE = "NA"
SCHEMA_VERSION = "1.0"

TRANSACTION_SCHEMA = """
    transaction_id string, customer_id string, merchant_id string, event_timestamp timestamp,
    amount double, merchant_category string, customer_state string,
    customer_home_latitude double, customer_home_longitude double,
    merchant_latitude double, merchant_longitude double, city_population bigint
"""
TRANSACTION_COLUMNS = tuple(
    column.split()[0] for column in TRANSACTION_SCHEMA.split(",")
)

MESSAGE_SCHEMA = (
    "message_id bigint, message_key string, payload string, received_at timestamp"
)
# The sort key that identifies a message and defines arrival order.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id")

PREDICTION_SCHEMA = """
    transaction_id string, event_timestamp timestamp, customer_id string, merchant_id string,
    amount double, merchant_category string, model_version string, fraud_probability double,
    decision string, risk_level string, latency_ms double, degraded_mode boolean,
    reason_codes_json string, created_at timestamp, request_source string
"""
LABEL_SCHEMA = "transaction_id string, is_fraud boolean, observed_at timestamp, label_source string"
OUTBOX_SCHEMA = """
    outbox_id bigint, topic string, message_key string, payload_json string,
    published_at timestamp, attempts int, created_at timestamp
"""
MANIFEST_SCHEMA = "file_name string, expected_sha256 string, expected_rows bigint, expected_frauds bigint"
SCORE_SCHEMA = """
    transaction_id string, model_name string, split_name string, amount double, is_fraud tinyint, score double
"""
CANDIDATE_SCHEMA = (
    "model_name string, list_order int, review_threshold double, block_threshold double"
)
