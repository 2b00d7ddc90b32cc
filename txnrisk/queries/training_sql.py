"""Feature encoding query in DuckDB SQL.

Trained models have no fixed expected output, so tests evaluate them on held-out data instead.
"""

from txnrisk.queries.exploration_sql import CHRONOLOGICAL_SPLITS
from txnrisk.queries.features_sql import FEATURE_TABLE
from txnrisk.schemas import NUMERIC_FEATURES

_SCALED_COLUMNS = ", ".join(
    f"{name} / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM fit) AS {name}"
    for name in NUMERIC_FEATURES
)


def _one_hot_sql(column: str) -> str:
    return f"""
    SELECT {column}, if(count(*) > 1, {column}, 'infrequent') AS label,
        sum(count(*)) OVER (PARTITION BY label) / sum(count(*)) OVER () AS part,
        if(part = 1, 1, 1 / sqrt(part * (1 - part))) AS scaled
    FROM fit GROUP BY {column}
    """


ENCODED_FEATURES = f"""
WITH split AS MATERIALIZED (
    SELECT f.* REPLACE (coalesce(customer_state, 'NA') AS customer_state), split_name
    FROM ({FEATURE_TABLE}) f JOIN ({CHRONOLOGICAL_SPLITS}) USING (transaction_id)
), fit AS MATERIALIZED (
    SELECT * FROM split WHERE split_name IN ('train', 'tune') AND is_fraud IS NOT NULL
)
SELECT transaction_id, split_name, {_SCALED_COLUMNS},
    c.label AS category_input, coalesce(c.scaled, 0) AS category_value,
    s.label AS state_input, coalesce(s.scaled, 0) AS state_value
FROM split
LEFT JOIN ({_one_hot_sql("merchant_category")}) c USING (merchant_category)
LEFT JOIN ({_one_hot_sql("customer_state")}) s USING (customer_state)
"""
