"""Operators that transform a document table into training data for language models.

A document table has `doc_id` (BIGINT) and `text` columns. Operators named `with_...` preserve all input rows and
columns and append new columns, overwriting any input column with the same name. No other column names are reserved.

Nothing else in `txnrisk` imports this package.
"""

from txnrisk.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
