"""Document quality scoring with a sparse rule ensemble (RuleFit).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a rule. Lasso logistic regression
then selects a small subset of the rules (Friedman and Popescu, 2008). The statistics and rules compile to a single
column expression, so scoring needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from txnrisk.llm.frames import let_sql, materialize
from txnrisk.llm.trees import Condition, fit_boosted_trees, fit_lasso_logistic


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"{numerator} / greatest({denominator}, 1)"


def _char_ratio_sql(char_class: str) -> str:
    return _ratio_sql(
        f"length(regexp_replace(marks, r'[^{char_class}]+', ''))", "characters"
    )


# All features are language-agnostic: short words serve as a proxy for stop words.
STATISTICS = {
    "log_words": "log1p(size(words))",
    "word_length": _ratio_sql("characters", "size(words)"),
    "line_words": _ratio_sql("size(words)", "size(lines)"),
    "distinct_word_share": _ratio_sql("size(array_distinct(words))", "size(words)"),
    "doubled_word_share": _ratio_sql(
        "size(filter(words, (word, i) -> word = get(words, i - 1)))", "size(words)"
    ),
    "short_word_share": _ratio_sql(
        "size(filter(words, word -> length(word) <= 3))", "size(words)"
    ),
    "distinct_line_share": _ratio_sql("size(array_distinct(lines))", "size(lines)"),
    "finished_line_share": _ratio_sql(
        "size(filter(lines, line -> right(line, 1) IN ('.', '?', '!')))", "size(lines)"
    ),
    "capital_share": _char_ratio_sql(r"\p{Lu}"),
    "digit_share": _char_ratio_sql(r"\p{N}"),
    "stop_share": _char_ratio_sql(".,;:"),
    "exclamation_share": _char_ratio_sql("!?"),
    "symbol_share": _char_ratio_sql(r"\p{S}#%&*@/\\_"),
}


@dataclass(frozen=True)
class Rule:
    """Adds `weight` to the log-odds of documents that meet all conditions."""

    conditions: tuple[Condition, ...]
    weight: float

    def sql(self, prefix: str = "") -> str:
        feature_names = list(STATISTICS)
        predicates = (
            f"{prefix}{feature_names[i]} {'>' if above else '<='} {threshold!r}D"
            for i, above, threshold in self.conditions
        )
        return " AND ".join(predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: Sequence[Rule]

    def score(self) -> Column:
        """Return the probability that the document in `text` is high quality."""
        terms = [
            f"IF({rule.sql('measured.')}, {rule.weight!r}D, 0D)" for rule in self.rules
        ]
        margin = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(let_sql(f"1 / (1 + exp(-({margin})))", measured=_statistics_sql()))


def text_statistics() -> Column:
    """Compute `STATISTICS` over the full `text` as a struct. All fields are 0 for null or empty text."""
    return expr(_statistics_sql())


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_samples: int = 20_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Train on the documents in `labels` (doc_id, quality 0 or 1), sampling up to `max_samples` of them by hash.

    Null ids and labels are skipped. Duplicate ids are reduced to their lowest label and one of their texts. Unless both
    classes are present, there are no rules and every score is the smoothed positive rate (0.5 with no labels).
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_samples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics().alias("measured"))
        .groupBy("doc_id", "quality")
        .agg(F.min("measured").alias("measured"))
        .collect()
    )
    sample.sort()
    targets = np.array([row.quality for row in sample], float)
    if len(set(targets)) < 2:
        return RuleEnsemble(
            math.log((targets.sum() + 1) / ((1 - targets).sum() + 1)), []
        )
    return _fit_ensemble(
        np.array([row.measured for row in sample], float), targets, penalty
    )


def with_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a non-null `quality_score` from 0 to 1. It depends only on `text`, with null treated as empty."""
    return docs.withColumn("quality_score", ensemble.score())


def _fit_ensemble(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> RuleEnsemble:
    trees = fit_boosted_trees(
        features, targets, rounds=30, depth=3, rate=0.2, feature_share=0.5
    )
    # Deduplicate paths that select identical or complementary rows, keeping the shortest.
    unique_paths = {}
    for path in sorted((path for tree in trees for path in tree.paths()), key=len):
        mask = np.all(
            [(features[:, i] > threshold) == above for i, above, threshold in path],
            axis=0,
        )
        unique_paths.setdefault(np.packbits(mask ^ mask[0]).tobytes(), (path, mask))
    rule_matrix = np.array([mask for _, mask in unique_paths.values()], bool).reshape(
        len(unique_paths), len(targets)
    )
    intercept, weights = fit_lasso_logistic(rule_matrix.T, targets, penalty)
    rules = [
        Rule(path, float(weight))
        for (path, _), weight in zip(unique_paths.values(), weights)
        if weight
    ]
    return RuleEnsemble(intercept, sorted(rules, key=lambda rule: -abs(rule.weight)))


def _statistics_sql() -> str:
    fields = ", ".join(
        f"'{name}', double({expression})" for name, expression in STATISTICS.items()
    )
    return let_sql(
        f"named_struct({fields})",
        whole="coalesce(text, '')",
        characters="length(whole)",
        words=r"array_remove(split(whole, r'\s+'), '')",
        lines=r"array_remove(split(replace(whole, '\r'), '\n'), '')",
        # Text is mostly lowercase letters and whitespace; stripping them once makes each character count cheap.
        marks=r"regexp_replace(whole, r'[a-z\s\p{Ll}\p{Lo}]+', '')",
    )
