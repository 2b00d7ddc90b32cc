"""Tests for the message wire formats. All payloads are synthetic, and many are intentionally invalid."""

import json

from tests.payments import (
    DAY,
    HOUR,
    MINUTE,
    START,
    TICK,
    make_event_payload,
    make_label_payload,
    make_message,
    make_payment,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    get_physical_plan,
    rows,
)
from txnrisk.operators import messages
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources import topics

VALID_PAYLOAD = make_event_payload(make_payment(1))


def make_event_with_raw_field(name, raw_json):
    """Return a valid event payload with one field's value replaced by raw JSON text."""
    return make_event_payload(make_payment(1), **{name: "@"}).replace('"@"', raw_json)


def table(spark, payloads):
    return make_df(
        spark,
        [
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )


def collect_by_payload(decoded_df, column):
    return {row["payload"]: row[column] for row in rows(decoded_df)}


def test_payload_must_be_single_strict_json_object(spark):
    malformed = [
        "",
        " ",
        "null",
        "12",
        '"{}"',
        "plain text",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + ",1]",
        f"/* note */{VALID_PAYLOAD}",
        make_event_with_raw_field("amount", "NaN"),
        make_event_with_raw_field("amount", "012"),
        make_event_with_raw_field("amount", "+1"),
        make_event_with_raw_field("customer_id", '"raw\ttab"'),
    ]
    expected = dict.fromkeys(malformed, ["malformed"]) | {
        f"\n {VALID_PAYLOAD}\t\r\n": []
    }
    assert (
        collect_by_payload(
            messages.decode_events(table(spark, [*expected, None])), "violations"
        )
        == expected
    )


def test_validates_each_event_field(spark):
    cases_by_field = {
        "schema_version": (['"1.0"'], ["1.0", "null", '"1.00"']),
        "currency": (['"USD"'], ["null", '"usd"']),
        "transaction_id": (
            ['"abc"', '"' + "😀" * 128 + '"', r'"Abc"'],
            ['"ab"', '"😀😀"', "12345", '"' + "x" * 129 + '"'],
        ),
        "amount": (
            ['"12.50"', "1e6", "4.25E1", "1e-300", "0.00000001", '"007"'],
            [
                "0",
                "1000000.01",
                '"1e3"',
                '" 5"',
                '"5."',
                '"5d"',
                '"NaN"',
                "true",
                "null",
                "1e999",
                "[5]",
                '{"a": 5}',
            ],
        ),
        "timestamp": (
            ['"2020-02-29T23:59:59.123456Z"', '"2020-03-02T00:00:00-23:59"'],
            [
                '"2020-03-02T00:00:00"',
                '"2020-03-02 00:00:00Z"',
                '"2019-02-29T00:00:00Z"',
                '"2020-03-02T00:00:60Z"',
                '"2020-03-02T00:00:00.1234567Z"',
                '"2020-03-02T00:00:00+0100"',
                r'"2020-03-02T00:00:00Z\n"',
                "1583107200",
            ],
        ),
        "merchant_category": (['"other"'], ['"Travel"']),
        "merchant_latitude": (["-90", '"90.0"'], ["90.0001", "false", "null"]),
        "customer_home_longitude": (["null", "180"], ["-181", "[1]"]),
        "customer_state": (["null"], [r'"OH\n"', '"oh"', '""']),
        "city_population": (
            [
                "null",
                "0",
                '"5200"',
                "120.0",
                "12345678.0",
                "1e3",
                "9223372036854775807",
            ],
            ["120.5", "-1", "9223372036854775808", "1e19", '"1e3"', "true", '""'],
        ),
    }
    expected = {}
    for name, (valid, invalid) in cases_by_field.items():
        expected |= {
            make_event_with_raw_field(name, raw_json): (
                [name] if raw_json in invalid else []
            )
            for raw_json in valid + invalid
        }
    assert (
        collect_by_payload(messages.decode_events(table(spark, expected)), "violations")
        == expected
    )


def test_all_violations_are_listed_in_order(spark):
    expected = {
        "{}": ["is_fraud", "observed_at", "source", "transaction_id"],
        make_label_payload("ab", "true", Source="x", note=None): [
            "extra_field",
            "is_fraud",
            "transaction_id",
        ],
        make_label_payload("abc", 2, schema_version=None): [
            "is_fraud",
            "schema_version",
        ],
        make_label_payload("abc", "1"): ["is_fraud"],
        make_label_payload("abc", 0, observed_at="1999-01-01T00:00:00"): [],
    }
    assert (
        collect_by_payload(messages.decode_labels(table(spark, expected)), "violations")
        == expected
    )


def test_converts_timestamps_to_utc_with_microsecond_precision(spark):
    timestamps = {
        "2020-03-02T00:00:00": START,
        "2020-03-02T05:30:00.000001+05:30": START + TICK,
        "2020-03-01T23:00:00.5-00:30": START - HOUR / 2 + 500_000 * TICK,
    }
    expected = {
        make_label_payload("abc", observed_at=text): timestamp
        for text, timestamp in timestamps.items()
    }
    assert (
        collect_by_payload(
            messages.decode_labels(table(spark, expected)), "observed_at"
        )
        == expected
    )


def test_decodes_escaped_and_literal_unicode_ids(spark):
    escaped = make_event_payload(make_payment(1), transaction_id="txn-Ü店😀")
    literal = json.dumps(json.loads(escaped), ensure_ascii=False)
    decoded_df = messages.decode_events(table(spark, [escaped, literal]))
    assert collect_by_payload(decoded_df, "transaction_id") == dict.fromkeys(
        [escaped, literal], "txn-Ü店😀"
    )


def test_timeliness_bounds_are_inclusive(spark):
    verdicts = {
        -DAY - TICK: "stale",
        -DAY: "timely",
        5 * MINUTE: "timely",
        5 * MINUTE + TICK: "future",
    }
    expected = {
        make_event_payload(make_payment(1, offset)): verdict
        for offset, verdict in verdicts.items()
    }
    assert (
        collect_by_payload(messages.decode_events(table(spark, expected)), "verdict")
        == expected
    )


def test_fills_null_state_and_population_but_not_home_location(spark):
    payload = make_event_payload(
        make_payment(1),
        customer_state=None,
        city_population=None,
        customer_home_latitude=None,
    )
    deduplicated_df = messages.deduplicate_events(
        messages.decode_events(table(spark, [payload]))
    )
    assert_same_rows(
        deduplicated_df,
        [
            {
                "customer_state": "NA",
                "city_population": 0,
                "customer_home_latitude": None,
            }
        ],
    )


def test_payload_is_parsed_once_despite_downstream_filters(spark, data_dir):
    deduplicated_df = messages.deduplicate_events(
        messages.decode_events(
            spark.read.parquet(f"{data_dir}/transaction_messages.parquet")
        )
    )
    assert (
        deduplicated_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("parseJson")
        == 1
    )
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_dead_letters_keep_only_raw_schema_version_and_transaction_id(spark):
    expected = {
        '{"schema_version": 1.0, "transaction_id": 1.50e3, "amount": 77}': (
            "1.0",
            "1.50e3",
            None,
        ),
        r'{"transaction_id": "a\"1é\\", "inner": {"schema_version": "2"}}': (
            None,
            'a"1é\\',
            None,
        ),
        '{"schema_version": true, "transaction_id": ["x"], "note": "'
        + r"\n" * 40_000
        + '"}': (None, None, None),
        f"[{VALID_PAYLOAD}]": (None, None, None),
        "": (None, None, 0),
        '{"transaction_id": "é"': (None, None, 23),
        make_event_payload(make_payment(1, -2 * DAY)): (None, "txn0001", None),
    }
    decoded_df = messages.decode_events(table(spark, [*expected, VALID_PAYLOAD]))
    dead_letters = collect_by_key(
        messages.dead_letters(decoded_df.union(decoded_df), topics.TRANSACTIONS_TOPIC),
        "message_id",
    )
    actual = [
        (
            row["payload_schema_version"],
            row["payload_transaction_id"],
            row["payload_bytes"],
        )
        for _, row in sorted(dead_letters.items())
    ]
    assert actual == list(expected.values())
    assert [dead_letters[message_id]["error_type"] for message_id in (0, 6)] == [
        "ValidationError",
        "ValueError",
    ]
    assert all(
        0 < len(row["error_message"]) <= 200 and "77" not in row["error_message"]
        for row in dead_letters.values()
    )


def test_kafka_records_round_trip(spark):
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    records = [
        {
            "topic": "t",
            "partition": partition,
            "offset": 5,
            "key": b"k",
            "value": "é".encode(),
            "timestamp": START,
        }
        for partition in (0, 1)
    ]
    messages_df = topics.from_kafka_records(make_df(spark, records, schema))
    assert messages_df.drop("topic").schema == make_df(spark, [], MESSAGE_SCHEMA).schema
    assert len(collect_by_key(messages_df, "message_id")) == 2
    kafka_df = topics.to_kafka_records(messages_df)
    assert rows(kafka_df) == [{"topic": "t", "key": "k", "value": "é"}] * 2
