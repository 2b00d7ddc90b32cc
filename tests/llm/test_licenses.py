import random
import re
import textwrap
from functools import cache
from itertools import pairwise

import pytest
import regex

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    uses_python_worker,
)
from tests.support import collect_by_key, rows
from txnrisk.llm import licenses, queries
from txnrisk.llm.license_templates import (
    NAME_STOPWORD_PATTERN,
    LicenseTemplate,
    default_templates,
)
from txnrisk.llm.licenses import with_licenses


@cache
def bigrams(text):
    words = re.findall(
        r"[^\W_]+",
        re.sub(licenses._COPYRIGHT_HOLDER_PATTERN, "", text)
        .lower()
        .replace("licence", "license"),
    )
    return frozenset(pairwise(words))


def dice_coefficient(text_a, text_b):
    a, b = bigrams(text_a), bigrams(text_b)
    return 2 * len(a & b) / max(len(a) + len(b), 1)


def brute_force_license_scores(text, templates):
    """Return the best Dice coefficient for each matched license by comparing every passage with every template."""
    lines = text.split("\n")
    names = [
        name
        for clause in re.findall(licenses._LICENSE_PREFIX_PATTERN, text)
        for name in re.split(licenses._NAME_BREAK, clause)
    ]
    passages = [text, *re.split(licenses._PARAGRAPH_BREAK, text), *lines]
    passages += [
        sentence
        for line in lines
        for sentence in regex.split(licenses._SENTENCE_BREAK, line)
    ]
    passages += [
        f"under {re.sub(NAME_STOPWORD_PATTERN, ' ', name)} license" for name in names
    ]
    best_matches = (
        min(
            (-dice_coefficient(passage, template.text), template.license)
            for template in templates
        )
        for passage in set(passages)
    )
    return {
        name: -negated_score
        for negated_score, name in sorted(best_matches, reverse=True)
        if -negated_score >= 0.8
    }


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{size:02d}", "made_up", make_random_text(0, size, 30))
        for size in (2, 3, 5, 8, 12, 20, 40)
    ]
    texts = []
    for _ in range(300):
        sampled_words = [
            word for word in rng.choice(templates).text.split() if rng.random() > 0.06
        ]
        texts.append(
            " ".join(
                sampled_words
                + make_random_text(rng.randrange(99), rng.randint(0, 6), 30).split()
            )
        )
    for row in rows(with_licenses(documents(spark, texts), templates, min_percent=75)):
        best_template = max(
            templates, key=lambda template: dice_coefficient(template.text, row["text"])
        )
        score = dice_coefficient(best_template.text, row["text"])
        expected = [
            {
                "license": best_template.license,
                "category": "made_up",
                "dice": pytest.approx(score),
            }
        ] * (score >= 0.75)
        assert row["licenses"] == expected


def test_detects_notices_embedded_in_longer_texts(spark):
    header = next(
        template.text
        for template in default_templates()
        if template.license == "GPL-2.0" and "option" in template.text
    )
    comment = "\n".join(
        f"# {line}" for line in textwrap.wrap(header.replace("program", "tool"), 50)
    )
    expected = {
        f"# Tool\n#\n{comment}\n\n{make_random_text(1, 300)}": ["GPL-2.0"],
        f"{make_random_text(2, 80_000)}\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
        "Some prose here. All rights reserved. More.\nLicensed under CC BY-NC 4.0": [
            "CC-BY-NC-4.0",
            "LicenseRef-Proprietary",
        ],
        "// SPDX-License-Identifier: Apache-2.0\n" * 3: ["Apache-2.0"],
        "This work is licensed under the Unheard License.": [],
        "word": [],
        "": [],
        None: [],
    }
    result_df = with_licenses(
        documents(spark, list(expected) * 2, [None, 1] * len(expected))
    )
    assert not uses_python_worker(result_df)
    for row in rows(result_df):
        assert [match["license"] for match in row["licenses"]] == expected[
            row["text"]
        ] and keeps_extra_columns(row)


def test_identifies_full_license_texts_and_common_notices(spark):
    # The copyright holder is fictional.
    holder = "the Regents of the Example Institute"
    text_by_license = {
        template.license: template.text for template in default_templates()
    }
    texts_with_holder = {
        name: f"Copyright (c) 1999 {holder}.\n\n"
        + re.sub(r"(?i)the\s+copyright\s+holders?", holder, text)
        for name, text in text_by_license.items()
        if len(text) > 1000
    }
    expected = {
        text: [name]
        for name, license_text in texts_with_holder.items()
        for text in (license_text, " ".join(license_text.lower().split()))
    } | {
        f"Copyright {holder}.\nAll rights reserved.\n\n{texts_with_holder['BSD-3-Clause']}": [
            "BSD-3-Clause"
        ],
        f"{texts_with_holder['BSD-3-Clause']}\n\n{make_random_text(3, 900)}": [
            "BSD-3-Clause"
        ],
        f"{make_random_text(3, 3000)}\n\n{text_by_license['CC0-1.0']}": ["CC0-1.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Some-exception) */": [
            "GPL-2.0"
        ],
        "This work is licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "Text is available under a Creative Commons Attribution-ShareAlike 3.0 License; more applies": [
            "CC-BY-SA-3.0"
        ],
        "It is distributed under the terms of the GNU GPLv3 or later.": ["GPL-3.0"],
        "Released under CC BY-NC-ND 2.0.": [],
        "All rights reserved. Released under the MIT license.": [
            "MIT",
            "LicenseRef-Proprietary",
        ],
    }
    assert len(texts_with_holder) == 11
    for row in rows(with_licenses(documents(spark, list(expected)))):
        assert [match["license"] for match in row["licenses"]] == expected[
            row["text"]
        ], row["text"][:200]


def test_handles_empty_documents_or_templates(spark):
    assert with_licenses(documents(spark, [])).isEmpty()
    assert (
        with_licenses(documents(spark, ["All rights reserved."]), []).first().licenses
        == []
    )


def test_query_matches_brute_force_and_flags_exactly_the_documents_with_notices(
    spark, data_dir
):
    actual_by_id = collect_by_key(queries.document_licenses(spark, data_dir), "doc_id")
    templates = default_templates()
    for row in rows(queries.table(spark, data_dir, "documents")):
        text = row["text"] or ""
        actual = actual_by_id[row["doc_id"]]
        assert (actual["license"] is not None) == bool(
            re.search("(?i)(licensed|released) under|all rights reserved", text)
        )
        assert ("MIT" in actual["all_licenses"]) == ("MIT License" in text)
        expected = brute_force_license_scores(text, templates)
        assert (actual["all_licenses"], actual["dice"]) == (
            ",".join(sorted(expected)),
            expected.get(actual["license"]),
        )
