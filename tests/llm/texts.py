"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, get_physical_plan

# Names the operators use internally for intermediate columns and lambda variables.
CONFLICTING_COLUMNS = "key doc_key row data start end span spans value words term position set_key cell tag whole x i".split()


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join("bacedifogu"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Build a three-partition DataFrame of texts, with extra columns whose names collide with internal ones."""
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    df = make_df(spark, records, "doc_id long, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def keeps_extra_columns(row: dict) -> bool:
    return all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


def uses_python_worker(df: DataFrame) -> bool:
    return any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )


def get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
