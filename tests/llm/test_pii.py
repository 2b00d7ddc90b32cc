"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    uses_python_worker,
)
from tests.support import collect_by_key, rows
from txnrisk.errors import TrainingDataError
from txnrisk.llm import pii, queries
from txnrisk.llm.pii_examples import generate_annotated_examples


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def find_strict_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        digits = extract_digits(value)[::-1]
        return (
            16 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_strict_spans_match_reference_regexes_on_edge_cases(spark, detector):
    rng = random.Random(1)
    fragments = [
        "a@b.co",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "x",
        "_",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1 " * 20_000,
        "a@" + "b." * 20_000,
        "é 10.0.0.1 " * 1500,
    ]
    result_df = pii.with_pii_spans(documents(spark, texts), detector)
    assert not uses_python_worker(result_df)
    for row in rows(result_df):
        strict_spans = [span for span in row["personal_spans"] if span["certain"]]
        assert sorted(places(strict_spans)) == sorted(
            find_strict_spans(row["text"])
        ), row["text"]
        assert keeps_extra_columns(row)


def test_model_is_accurate_on_held_out_examples(spark, detector):
    predictions = rows(
        pii.with_pii_spans(
            generate_annotated_examples(spark, per_family=30, seed=9), detector
        )
    )
    detected = [
        set(places(row["spans"])) <= set(places(row["personal_spans"]))
        for row in predictions
        if row["spans"]
    ]
    false_positives = [
        any(not span["certain"] for span in row["personal_spans"])
        for row in predictions
        if not row["spans"]
    ]
    assert sum(detected) >= 0.97 * len(detected)
    assert sum(false_positives) <= 0.03 * len(false_positives)


def test_redaction_uses_format_and_context(spark, detector):
    digest = "5b99a6ad1541b47c08e07031f8bf3610372d077f"
    clean_text = make_random_text(0, 40_000)
    expected = {
        "﻿😀 write to jo@example.org.": "﻿😀 write to <EMAIL>.",
        "or jo [at] example [dot] org now": "or <EMAIL> now",
        "call 212-555-0142 today": "call <PHONE> today",
        "order 212-555-0142 shipped": "order 212-555-0142 shipped",
        f'token = "{digest}" here': 'token = "<SECRET>" here',
        f"commit {digest} here": f"commit {digest} here",
        "+1 (212) 555-0142 4111111111111111 10.0.0.1": "<PHONE> <CARD> <IP>",
        "4111111111111111@example.org": "<EMAIL>",
        "at 12:30:45 it cost 1 250 000 USD": "at 12:30:45 it cost 1 250 000 USD",
        clean_text: clean_text,
        "": "",
        None: None,
    }
    redacted = collect_by_key(
        pii.redact(documents(spark, list(expected)), detector), "doc_id"
    )
    assert [redacted[doc_id]["text"] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_redacts_secrets_and_preserves_benign_text_in_handwritten_examples(
    spark, detector
):
    benign_texts = [
        "Key: Understanding the problem",
        "The secret: happiness is simple",
        "Primary key: customer_id",
        "Foreign key: billingAddress, which may be null",
        "Her secret: patience, and a lot of butter.",
        "Unexpected token: semicolon on line 4",
        "Password: required for all accounts",
        "rows.sort(key=itemgetter)",
        "One key point: well-being matters more than pay.",
        "By the same token: everything has its price.",
    ]
    secrets_by_template = {
        "Log in with password: {} and change it": "Winter2031",
        "export MAIL_PASSWORD={}": "correcthorse",
        "?user=jo&pwd={} was in the log": "opensesame",
        "My API key: {} (do not share)": "q8Zr41LmT0vXe7Bn2KdP",
        'client_secret = "{}"': "9f2c47d1e08b3a65c4d7f0192e8a5b3c",
        "The reset link has token={}.": "Xk29dLq0Pz7w",
    }
    texts = benign_texts + [
        template.format(secret) for template, secret in secrets_by_template.items()
    ]
    redacted = collect_by_key(pii.redact(documents(spark, texts), detector), "doc_id")
    expected = benign_texts + [
        template.format("<SECRET>") for template in secrets_by_template
    ]
    assert [redacted[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, detector):
    redacted_df = pii.redact(documents(spark, ["a@b.co"] * 3, [None, 1, 1]), detector)
    assert [row["text"] for row in rows(redacted_df)] == ["<EMAIL>"] * 3
    assert pii.redact(documents(spark, []), detector).isEmpty()
    with pytest.raises(TrainingDataError):
        pii.fit_detector(generate_annotated_examples(spark, per_family=0))


def test_query_hashes_strict_spans_and_does_not_flag_plain_prose(spark, data_dir):
    results_by_id = collect_by_key(
        queries.personal_data_spans(spark, data_dir), "doc_id"
    )
    for row in rows(queries.table(spark, data_dir, "documents")):
        spans, actual = find_strict_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            actual["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual["n_card"] == sum(kind == "card" for kind, _, _ in spans)
        assert re.search("[0-9@]|AKIA", row["text"] or "") or actual["spans"] == ""
