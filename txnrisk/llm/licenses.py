"""License detection using the Dice coefficient between sets of word bigrams.

A notice is usually a small part of a document, so each paragraph, line and sentence is compared separately, as are the
full text and each name following a phrase like "licensed under". The scan is a single SQL expression with the templates
inlined as a literal, so it needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from txnrisk.errors import SettingsError
from txnrisk.llm.frames import let_sql
from txnrisk.llm.license_templates import (
    CONTAINED_IN,
    NAME_STOPWORD_PATTERN,
    RIGHTS_RESERVED,
    LicenseTemplate,
    default_templates,
)
from txnrisk.sources.tables import create_local_dataframe

MAX_TEMPLATE_CHARS = 4_000_000

_TEMPLATES_TYPE = (
    "array<struct<license: string, category: string, bigrams: array<string>>>"
)
# A line containing only comment markers also ends a paragraph.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;-]*+\n"
_SENTENCE_BREAK = r"[.!?] ++(?=\p{Lu})"
_GRANTING_VERBS = "licen[sc]ed|released|distributed|published|available"
_LICENSE_PREFIX_PATTERN = (
    rf"(?i)\b(?:(?:{_GRANTING_VERBS})\s+under\b|SPDX-License-Identifier:)\s*(.+)"
)
_NAME_BREAK = r"(?i)[.!?](?!\S)|[;()<>]| (?:-|or|and|with|see|under) "
_COPYRIGHT_HOLDER_PATTERN = r"(?is)(?<=neither the name) of .{1,100}?(?=\snor\s)"
# Bigrams of templates up to this size are inlined in the query to filter out most passages before any comparison.
_SHORT_BIGRAMS = 300


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_percent: int = 80,
) -> DataFrame:
    """Add `licenses`, an array of (license, category, dice) with one entry per license, best match first.

    A passage matches its most similar template if their Dice coefficient is at least `min_percent` percent. Ties go to
    the first license by name, and "All rights reserved" sorts after all other licenses. Matching ignores case,
    punctuation, line wrapping and the spelling "licence". Texts are never truncated, and a null or empty text has no
    licenses. Rows are processed independently, so ids, duplicate rows and empty input need no special handling.
    """
    template_bigrams = _compute_template_bigrams(
        docs.sparkSession, default_templates() if templates is None else templates
    )
    best_match = let_sql(
        _best_template_sql(template_bigrams, min_percent), own=_bigrams_sql("passage")
    )
    is_contained = " OR ".join(
        f"it.license = '{name}' AND arrays_overlap(matches.license, array{_to_sql_list(containing_licenses)})"
        for name, containing_licenses in CONTAINED_IN.items()
    )
    licenses = let_sql(
        f"""transform(filter(matches, (it, i) -> array_position(matches.license, it.license) = i + 1
                                                 AND NOT ({is_contained})),
                      it -> named_struct('license', it.license, 'category', it.category, 'dice', -it.lack))""",
        lines=r"split(text, '\n')",
        names=f"flatten(transform(regexp_extract_all(text, r'{_LICENSE_PREFIX_PATTERN}'), rest -> split(rest, r'{_NAME_BREAK}')))",
        passages=f"""array_distinct(concat(
            array(text), split(text, r'{_PARAGRAPH_BREAK}'), lines,
            flatten(transform(lines, line -> split(line, r'{_SENTENCE_BREAK}'))),
            transform(names, name -> concat('under ', regexp_replace(name, r'{NAME_STOPWORD_PATTERN}', ' '), ' license'))))""",
        by_dice=f"""sort_array(array_distinct(
            filter(transform(passages, passage -> {best_match}), it -> -it.lack >= {min_percent / 100!r}D)))""",
        matches=f"""concat(filter(by_dice, it -> it.license <> '{RIGHTS_RESERVED}'),
                           filter(by_dice, it -> it.license = '{RIGHTS_RESERVED}'))""",
    )
    prefilter_words = _to_sql_list(
        ["under", "spdx", *_select_prefilter_words(template_bigrams, min_percent)]
    )
    may_match = f"exists({_words_sql('text')}, word -> word IN {prefilter_words})"
    return docs.withColumn("licenses", expr(f"IF({may_match}, {licenses}, array())"))


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Compute each template's bigrams with the same SQL expression that is applied to documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise SettingsError(
            f"templates travel with every task and may have {MAX_TEMPLATE_CHARS:,} characters in all"
        )
    df = create_local_dataframe(
        spark,
        [template._asdict() for template in templates],
        "license string, category string, text string",
    )
    return df.selectExpr(
        "license", "category", f"{_bigrams_sql('text')} AS bigrams"
    ).collect()


def _best_template_sql(templates: Sequence[Row], min_percent: int) -> str:
    """Build SQL for the template most similar to the bigram array `own`, or null if the size bounds prune them all."""

    # Dice is 2c / (a + b) with c common bigrams. Since c <= b, reaching p percent requires (200 - p) c >= p a.
    def bound_sql(overlap: str, size: str) -> str:
        return f"{200 - min_percent}L * {overlap} >= {min_percent}L * {size}"

    templates_hex = json.dumps([row.asDict() for row in templates]).encode().hex()
    short_bigrams = _to_sql_list(
        bigram
        for row in templates
        if len(row.bigrams) <= _SHORT_BIGRAMS
        for bigram in row.bigrams
    )
    max_overlap = f"size(filter(own, bigram -> bigram IN {short_bigrams}))"
    may_match = f"{bound_sql('size(own)', str(_SHORT_BIGRAMS))} OR {bound_sql(max_overlap, 'size(own)')}"
    in_bounds = f"{bound_sql('size(own)', 'size(it.bigrams)')} AND {bound_sql('size(it.bigrams)', 'size(own)')}"
    best_match = f"""array_min(transform(
        filter(from_json(string(X'{templates_hex}'), '{_TEMPLATES_TYPE}'), it -> {in_bounds}),
        it -> named_struct('lack', -2D * size(array_intersect(own, it.bigrams)) / (size(own) + size(it.bigrams)),
                           'license', it.license, 'category', it.category)))"""
    return f"IF(size(own) > 0 AND ({may_match}), {best_match}, NULL)"


def _select_prefilter_words(
    templates: Sequence[Row], min_percent: int
) -> Iterator[str]:
    """Yield long words, at least one of which must appear in a text for it to match any template.

    Each template contributes a word from one more bigram than a match is allowed to miss.
    """
    for row in templates:
        max_missing = len(row.bigrams) * (200 - 2 * min_percent) // (200 - min_percent)
        yield from sorted(
            (max(bigram.split(), key=len) for bigram in row.bigrams),
            key=len,
            reverse=True,
        )[: max_missing + 1]


def _to_sql_list(phrases: Iterable[str]) -> str:
    """Format distinct phrases as a SQL list. Normalized words contain no characters that need escaping."""
    return "('" + "', '".join(sorted(set(phrases))) + "')"


def _words_sql(text: str) -> str:
    return rf"regexp_extract_all(replace(lower({text}), 'licence', 'license'), r'\p{{javaLetterOrDigit}}+', 0)"


def _bigrams_sql(text: str) -> str:
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    return let_sql(
        f"array_distinct({bigrams})",
        words=_words_sql(f"regexp_replace({text}, r'{_COPYRIGHT_HOLDER_PATTERN}', '')"),
    )
