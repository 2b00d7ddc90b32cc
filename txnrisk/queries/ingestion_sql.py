"""DuckDB reference SQL for the ingestion queries."""

from txnrisk.schemas import CATEGORIES, RAW_COLUMNS

_SPLIT_CSV_LINE = """
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), ''))
"""
_RAW_COLUMN_EXPRS = ", ".join(
    f"r.cells[list_position(h.cells, '{name}')] AS \"{name}\"" for name in RAW_COLUMNS
)

RAW_RECORDS = rf"""
WITH listed AS (
    SELECT file_name, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM source_files SEMI JOIN source_manifest USING (file_name)
), split AS (
    SELECT file_name, record_no, {_SPLIT_CSV_LINE} AS cells
    FROM (SELECT file_name, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM listed)
)
SELECT file_name, r.record_no, {_RAW_COLUMN_EXPRS}
FROM split r JOIN split h USING (file_name)
WHERE h.record_no = 0 AND r.record_no > 0
"""


def _parse_decimal_sql(column: str) -> str:
    return rf"""if(regexp_full_match("{column}", '-?\d+(\.\d+)?'), try_cast("{column}" AS DOUBLE), NULL)"""


_NULL_FIELD_COUNT = " + ".join(f'("{name}" IS NULL)::INT' for name in RAW_COLUMNS)
_TYPED_RECORDS = rf"""
SELECT *,
    {_NULL_FIELD_COUNT} AS empty_cells,
    if(regexp_full_match(trans_date_trans_time, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d'),
       timezone('UTC', try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')), NULL) AS event_timestamp,
    year(timezone('UTC', event_timestamp)) IN (2019, 2020) AS in_window,
    {_parse_decimal_sql("amt")} AS amount,
    {_parse_decimal_sql("lat")} AS customer_home_latitude,
    {_parse_decimal_sql("long")} AS customer_home_longitude,
    {_parse_decimal_sql("merch_lat")} AS merchant_latitude,
    {_parse_decimal_sql("merch_long")} AS merchant_longitude,
    if(regexp_full_match(city_pop, '\d{{1,18}}'), try_cast(city_pop AS BIGINT), NULL) AS city_population
FROM ({RAW_RECORDS})
"""

CHECKSUM_AUDIT = """
SELECT file_name,
    CASE WHEN file_text IS NULL THEN 'missing' WHEN sha256(file_text) = expected_sha256 THEN 'ok'
         ELSE 'mismatch' END AS status,
    sha256(file_text) AS actual_sha256, strlen(file_text) AS file_bytes
FROM source_manifest LEFT JOIN source_files USING (file_name)
"""

SOURCE_PROFILE = f"""
SELECT count(*) AS records, count(*) FILTER (is_fraud = '1') AS fraud_records,
    fraud_records / nullif(records, 0) AS fraud_rate,
    count(DISTINCT trans_num) AS unique_transactions, count(DISTINCT cc_num) AS customers,
    count(DISTINCT merchant) AS merchants,
    min(event_timestamp) AS minimum_timestamp, max(event_timestamp) AS maximum_timestamp,
    min(amount) AS minimum_amount, max(amount) AS maximum_amount,
    coalesce(sum(empty_cells), 0)::BIGINT AS null_values,
    coalesce(list_sort(list(DISTINCT category) FILTER (category IS NOT NULL)), []) AS categories
FROM ({_TYPED_RECORDS})
"""

CATEGORY_REGISTRY_DIFF = f"""
SELECT category, if(records IS NULL, 'absent', 'unknown') AS problem, coalesce(records, 0) AS records
FROM (SELECT category, count(*) AS records FROM ({RAW_RECORDS}) WHERE category IS NOT NULL GROUP BY ALL) seen
FULL JOIN (SELECT unnest({list(CATEGORIES)}) AS category) registry USING (category)
WHERE seen.category IS NULL OR registry.category IS NULL
"""

DELIVERY_CHECKS = f"""
WITH typed AS MATERIALIZED ({_TYPED_RECORDS}), checks(check_name, violations) AS (
    SELECT 'checksums', count(*) FROM ({CHECKSUM_AUDIT}) WHERE status <> 'ok'
    UNION ALL SELECT 'row_count', abs(count(*) - (SELECT coalesce(sum(expected_rows), 0) FROM source_manifest))
        FROM typed
    UNION ALL SELECT 'fraud_count', abs(count(*) - (SELECT coalesce(sum(expected_frauds), 0) FROM source_manifest))
        FROM typed WHERE is_fraud = '1'
    UNION ALL SELECT 'unique_ids', count(trans_num) - count(DISTINCT trans_num) FROM typed
    UNION ALL SELECT 'positive_amounts', count(amt) FROM typed WHERE (amount > 0) IS NOT TRUE
    UNION ALL SELECT 'no_nulls', coalesce(sum(empty_cells), 0) FROM typed
    UNION ALL SELECT 'category_registry', count(*) FROM ({CATEGORY_REGISTRY_DIFF})
    UNION ALL SELECT 'time_window', count(trans_date_trans_time) FROM typed WHERE in_window IS NOT TRUE
)
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM checks
"""

_VALIDATED_RECORDS = f"""
SELECT *, coalesce(flaw, if(
    row_number() OVER (PARTITION BY trans_num, flaw ORDER BY file_name, record_no) > 1, 'duplicate_id', NULL)) AS reason
FROM (
    SELECT *, CASE
        WHEN empty_cells > 0 THEN 'missing_value'
        WHEN event_timestamp IS NULL OR is_fraud NOT IN ('0', '1') OR amount + city_population + merchant_latitude
            + merchant_longitude + customer_home_latitude + customer_home_longitude IS NULL THEN 'unreadable_value'
        WHEN amount <= 0 THEN 'non_positive_amount'
        WHEN category NOT IN {CATEGORIES} THEN 'unknown_category'
        WHEN NOT in_window THEN 'outside_window' END AS flaw
    FROM ({_TYPED_RECORDS})
)
"""

REJECTED_RECORDS = f"SELECT file_name, record_no, trans_num, reason FROM ({_VALIDATED_RECORDS}) WHERE reason IS NOT NULL"

PROCESSED_TRANSACTIONS = f"""
SELECT trans_num AS transaction_id,
    'cust_' || sha256('portfolio-v1:cust:' || cc_num)[:20] AS customer_id,
    'merchant_' || sha256('portfolio-v1:merchant:' || merchant)[:20] AS merchant_id,
    event_timestamp, amount, category AS merchant_category, state AS customer_state,
    customer_home_latitude, customer_home_longitude, merchant_latitude, merchant_longitude,
    city_population, is_fraud::TINYINT AS is_fraud
FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL
"""
