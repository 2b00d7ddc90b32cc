"""PII detection and redaction using gradient-boosted trees over candidate spans.

High-recall regexes generate candidate spans, which may overlap. Boosted trees score each span from its format and
context, and the calibrated score is compared with a threshold per PII type. Matches of four strict rules are always
kept. The detector compiles to a single SQL expression over `text`, so it needs no shuffle and no Python UDF.

Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, xxhash64

from txnrisk.errors import TrainingDataError
from txnrisk.llm.frames import let_sql
from txnrisk.llm.pii_examples import generate_annotated_examples
from txnrisk.llm.trees import Node, fit_boosted_trees, fit_lasso_logistic, sigmoid

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "secret")
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of `pattern` in texts that pass the cheap prefilter `needs`.

    Matches shorter than `shortest` characters are dropped. The rest are marked `certain` if they satisfy `rule`, and
    are otherwise left to the model.
    """

    name: str
    kind: str
    pattern: str
    needs: str = "has_digit"
    rule: str = "false"
    shortest: int = 0


_LUHN_CHECK_SQL = """CASE WHEN length(digits) BETWEEN 13 AND 19 THEN aggregate(sequence(1, length(digits)), 0, (total, place) ->
    total + int(substr(IF(place % 2 = 1, '0123456789', '0246813579'), int(substr(digits, -place, 1)) + 1, 1))
) % 10 = 0 ELSE false END"""
_VALID_OCTETS_SQL = r"forall(split(value, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))"

# Possessive quantifiers prevent JVM stack overflows on long matches. Anchoring each match to the start of a run of its
# leading characters, or to the end of the previous match (\G), keeps the search linear.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        rule="true",
    ),
    CandidateGenerator(
        "dotted_quad",
        "ip",
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rule=_VALID_OCTETS_SQL,
    ),
    CandidateGenerator(
        "digit_run",
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        rule=f"length(digits) >= 16 AND {_LUHN_CHECK_SQL}",
        shortest=13,
    ),
    CandidateGenerator(
        "dialled_number",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        rule="length(digits) BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "spelled_email",
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs="contains(text, 'at]') OR contains(text, 'at)')",
    ),
    CandidateGenerator(
        "colon_groups",
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        "contains(text, ':')",
    ),
    CandidateGenerator(
        "card_groups",
        "card",
        r"\d(?<!\d\d)\d{3}(?:(?:[ .-]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone_groups",
        "phone",
        r"(?=[+(\d])(?<![\w.-])(?:\+\d{1,3} ?)?\(?\d{2,5}\)?[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator(
        "id_groups", "national_id", r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?![\d-])"
    ),
    CandidateGenerator(
        "assigned_value",
        "secret",
        r"(?<=[=:] ?[\x22\x27]?)[\w+][\w/+!@#$%^&*-]{7,}+",
        needs="contains(text, '=') OR contains(text, ':')",
    ),
    CandidateGenerator(
        "long_token",
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d|AKIA)[\w-]{20,}+",
        needs="has_digit OR contains(text, 'AKIA')",
    ),
)


def _char_count_sql(char_class: str) -> str:
    return f"regexp_count(span.value, r'[{char_class}]')"


def _preceded_by_sql(keywords: str) -> str:
    return rf"int(span.before RLIKE r'(?i)(?<![a-z])(?:{keywords})(?![a-z])(?:\W+\w{{1,6}})?\W*$')"


FEATURES = {
    **{
        f"from_{generator.name}": f"int(span.generator = '{generator.name}')"
        for generator in CANDIDATE_GENERATORS
    },
    "characters": "length(span.value)",
    "digits": "length(span.digits)",
    "small_letters": _char_count_sql("a-z"),
    "capitals": _char_count_sql("A-Z"),
    "letters_beyond_hex": _char_count_sql("g-zG-Z"),
    "dots": _char_count_sql("."),
    "dashes": _char_count_sql("-"),
    "blanks": _char_count_sql(" "),
    "colons": _char_count_sql(":"),
    "brackets": _char_count_sql("()"),
    "first_character": "ascii(span.value)",
    "meets_rule": "int(span.certain)",
    "passes_luhn": f"int({let_sql(_LUHN_CHECK_SQL, digits='span.digits')})",
    "has_key_prefix": "int(span.value RLIKE '^(?:AKIA|gh[pos]_|sk[-_]|xox[bp]-)')",
    "is_made_of_words": "int(span.value RLIKE '^(?:[A-Z]?[a-z]{2,}+[_-]?)++$')",
    "after_equals_sign": r"int(span.before RLIKE r'= ?[\x22\x27]?$')",
    "after_password_word": _preceded_by_sql("password|passwd|pwd"),
    "after_phone_word": _preceded_by_sql("phone|tel|call|mobile|fax|dial"),
    "after_card_word": _preceded_by_sql("card|visa|amex|mastercard"),
    "after_network_word": _preceded_by_sql("ip|host|client|address|server"),
    "after_identity_word": _preceded_by_sql("ssn|security|taxpayer|identity"),
    "after_secret_word": _preceded_by_sql(
        "password|passwd|pwd|token|secret|key|bearer"
    ),
    "after_reference_word": _preceded_by_sql(
        "order|invoice|version|isbn|commit|checksum|sha1|md5|serial|part|ref|id|total"
    ),
    "before_unit": r"int(span.after RLIKE r'(?i)^ ?(?:usd|eur|dollars|km|kg|units|bytes|people)\b')",
    "inside_longer_number": r"int(span.before RLIKE r'\d[.-]$' OR span.after RLIKE r'^[.-]\d')",
}


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees over `FEATURES`, with Platt scaling parameters and a probability threshold per PII type."""

    trees: Sequence[Node]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability_sql(self) -> str:
        margin = " + ".join(
            tree.sql([f"x[{i}]" for i in range(len(FEATURES))]) for tree in self.trees
        )
        return let_sql(
            f"1 / (1 + exp(-({self.intercept!r}D + {self.slope!r}D * ({margin}))))",
            x=_features_sql(),
        )

    def threshold_sql(self) -> str:
        return f"CASE span.kind {' '.join(f'WHEN {kind!r} THEN {threshold!r}D' for kind, threshold in self.thresholds.items())} END"


def fit_detector(
    annotated_docs: DataFrame,
    max_samples: int = 50_000,
    false_negative_cost: float = 2.0,
) -> PiiDetector:
    """Train a detector on rows with `text` and ground-truth `spans`, an array of (kind, start, end).

    Up to `max_samples` candidates are sampled by hash. Candidates from two thirds of the texts train the trees, and the
    rest are held out for calibration and threshold tuning. `false_negative_cost` is relative to a false positive.
    """
    candidates = annotated_docs.select(
        xxhash64("text").alias("lot"),
        col("spans").alias("truth"),
        explode(expr(_candidates_sql())).alias("span"),
    )
    label_sql = "exists(truth, it -> it.kind = span.kind AND it.start = span.start AND it.end = span.end)"
    sample = (
        candidates.orderBy("lot", "span")
        .limit(max_samples)
        .selectExpr(
            f"{_features_sql()} AS x",
            f"{label_sql} IS TRUE AS label",
            "span.kind",
            "pmod(lot, 3) = 0 AS spare",
        )
        .collect()
    )
    features, labels, kinds, is_holdout = (
        np.array([row[i] for row in sample]) for i in range(4)
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise TrainingDataError(
            "the annotated texts give too few true and false candidates"
        )
    trees = fit_boosted_trees(
        features[~is_holdout],
        labels[~is_holdout],
        rounds=40,
        depth=4,
        rate=0.3,
        feature_share=0.7,
    )
    margins, labels, kinds = (
        sum(tree.values(features[is_holdout]) for tree in trees),
        labels[is_holdout],
        kinds[is_holdout],
    )
    # Platt's smoothed targets lie strictly between 0 and 1, which keeps the slope finite when the classes are separable.
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    intercept, (slope,) = fit_lasso_logistic(margins[:, None], targets, penalty=0.0)
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in PII_TYPES
    }
    return PiiDetector(trees, float(slope), intercept, thresholds)


def default_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on the bundled synthetic examples, for users without their own annotated data."""
    return fit_detector(generate_annotated_examples(spark))


def with_pii_spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add `personal_spans`, an array of (kind, start, end, certain, probability) sorted by start, longest first.

    `certain` marks strict-rule matches. Any other span contained in a retained span is dropped. Null or empty text has
    no spans. Rows are processed independently, so null ids, duplicate ids and empty tables need no special handling.
    """
    return docs.withColumn("personal_spans", expr(_spans_sql(detector)))


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each group of overlapping spans in `text` with the first span's tag, such as `<EMAIL>`.

    Texts without spans (including nulls) and all other columns are unchanged.
    """

    # UTF-32 is fixed-width, so each substring can be sliced by offset without scanning from the start of the text.
    def substring_sql(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    tagged_sql = (
        f"concat({substring_sql('reach[i]', 'span.start')}, '<', upper(span.kind), '>')"
    )
    redacted_sql = let_sql(
        f"""concat(array_join(transform(spans, (span, i) -> IF(span.start >= reach[i], {tagged_sql}, '')), ''),
                   {substring_sql("element_at(reach, -1)", "length(text)")})""",
        wide="encode(text, 'UTF-32')",
        reach=_prefix_scan_sql("concat(array(0), spans.end)", "greatest({}, {})"),
    )
    redacted = expr(
        let_sql(
            f"IF(size(spans) > 0, {redacted_sql}, text)", spans=_spans_sql(detector)
        )
    )
    # A single-row explode stops Spark from inlining the expression into downstream filters, where a Python UDF over it fails.
    return docs.withColumn("text", explode(array(redacted)))


def _spans_sql(detector: PiiDetector) -> str:
    # The first three struct fields are the sort key.
    scored_sql = f"""transform({_candidates_sql()}, span -> named_struct(
        'start', span.start, 'minus_end', -span.end, 'doubtful', NOT span.certain, 'kind', span.kind,
        'probability', {detector.probability_sql()}))"""
    is_accepted_sql = (
        f"NOT span.doubtful OR span.probability >= {detector.threshold_sql()}"
    )
    return let_sql(
        """transform(
            filter(chosen, (span, i) -> NOT span.doubtful OR -span.minus_end > coalesce(get(reach, i - 1), 0)),
            span -> named_struct('kind', span.kind, 'start', span.start, 'end', -span.minus_end,
                                 'certain', NOT span.doubtful, 'probability', span.probability))""",
        chosen=f"sort_array(filter({scored_sql}, span -> {is_accepted_sql}))",
        reach=_prefix_scan_sql(
            "transform(chosen, span -> -span.minus_end)", "greatest({}, {})"
        ),
    )


def _candidates_sql() -> str:
    span_arrays_sql = ", ".join(
        _generator_spans_sql(generator) for generator in CANDIDATE_GENERATORS
    )
    return let_sql(f"concat({span_arrays_sql})", has_digit="text RLIKE '[0-9]'")


def _generator_spans_sql(generator: CandidateGenerator) -> str:
    """Build the SQL for one generator's spans. Spark returns no match offsets, so they are summed from match and gap lengths."""
    span_sql = let_sql(
        f"""named_struct(
            'kind', '{generator.kind}', 'generator', '{generator.name}',
            'start', ends[i] - length(value), 'end', ends[i],
            'value', value, 'digits', digits, 'certain', {generator.rule},
            'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS}))""",
        digits="regexp_replace(value, '[^0-9]+', '')",
    )
    spans_sql = let_sql(
        f"filter(transform(found, (value, i) -> {span_sql}), span -> length(span.value) >= {generator.shortest})",
        gaps=f"split(text, r'{generator.pattern}')",
        ends=_prefix_scan_sql(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
        ),
    )
    matches_sql = f"IF({generator.needs}, regexp_extract_all(text, r'{generator.pattern}', 0), array())"
    return let_sql(f"IF(size(found) > 0, {spans_sql}, array())", found=matches_sql)


def _features_sql() -> str:
    return f"array({', '.join(FEATURES.values())})"


def _prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Build the SQL for a running sum or maximum of non-negative integers, using an O(n log n) Hillis-Steele scan."""
    step_sql = combine_template.format(
        "own", "coalesce(get(so_far, place - shiftleft(1, level)), 0)"
    )
    return let_sql(
        f"""aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers,
                      (so_far, level) -> transform(so_far, (own, place) -> {step_sql}))""",
        numbers=array_sql,
    )


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest empirical cost, breaking ties by distance to the Bayes-optimal threshold."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        flagged = probs >= threshold
        return false_negative_cost * (labels & ~flagged).sum() + (
            flagged & ~labels
        ).sum(), abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)
