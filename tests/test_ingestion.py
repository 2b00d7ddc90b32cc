import csv
import hashlib
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, make_df, collect_by_key, rows
from txnrisk.errors import DeliveryError
from txnrisk.operators import raw_records
from txnrisk.plans.ingestion import process_delivery, validate_delivery
from txnrisk.schemas import CATEGORIES, MANIFEST_SCHEMA, RAW_COLUMNS
from txnrisk.sources import deliveries
from txnrisk.sources.reports import read_json
from txnrisk.sources.tables import read_table

# The cardholder and card number are synthetic test data.
CARDHOLDER = {
    "cc_num": "0099000011112222",
    "first": "Zoë",
    "last": "Invented",
    "gender": "F",
    "street": '1 "Quoted" Way, Unit \\2',
    "city": "Nowhereton",
    "zip": "01234",
    "job": " padded ",
    "dob": "1980-01-02",
}


def record(trans_num, **overrides):
    defaults = {
        "trans_date_trans_time": "2019-06-01 12:00:00",
        "merchant": "Shop, Inc",
        "category": "home",
        "amt": "12.50",
        "state": "IL",
        "lat": "40.1",
        "long": "-88",
        "city_pop": "007",
        "trans_num": trans_num,
        "unix_time": "1",
        "merch_lat": "41",
        "merch_long": "-87.5",
        "is_fraud": "0",
    }
    return CARDHOLDER | defaults | overrides


def make_csv_text(records, columns=RAW_COLUMNS, **csv_options):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **csv_options)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_manifest(files, **overrides):
    return [
        {
            "file_name": name,
            "expected_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "expected_rows": 0,
            "expected_frauds": 0,
        }
        | overrides
        for name, text in files.items()
    ]


@pytest.fixture(params=["table", "folder"])
def deliver(request, spark, tmp_path):
    def build_delivery(files, manifest_rows=None):
        manifest_df = make_df(
            spark,
            make_manifest(files) if manifest_rows is None else manifest_rows,
            MANIFEST_SCHEMA,
        )
        if request.param == "table":
            file_rows = [
                {"file_name": name, "file_text": text} for name, text in files.items()
            ]
            return deliveries.TableDelivery(
                make_df(spark, file_rows, "file_name string, file_text string"),
                manifest_df,
            )
        folder = tmp_path / "raw files"
        folder.mkdir(exist_ok=True)
        for name, text in files.items():
            Path(folder, name).write_bytes(text.encode())
        return deliveries.FolderDelivery(str(folder), manifest_df)

    return build_delivery


@pytest.fixture
def every_file_is_large(monkeypatch):
    for name, value in {
        "LARGE_TEXT_BYTES": 600,
        "LARGE_FILE_BYTES": 600,
        "RANGE_BYTES": 997,
        "BLOCK_LINES": 3,
    }.items():
        monkeypatch.setattr(deliveries, name, value)


def test_records_match_python_csv_reader(spark, deliver, every_file_is_large):
    samples = [
        record(
            f"t{i}", memo='a "long", memo ' * 2000 * (i == 1), job="" if i % 2 else '"'
        )
        for i in range(60)
    ]
    files = {
        "plain.csv": make_csv_text(samples),
        "odd name+100%.csv": make_csv_text(
            samples[:3], ["", "memo", *reversed(RAW_COLUMNS)], lineterminator="\n"
        ).rstrip("\n"),
        "quoted.csv": "\n"
        + make_csv_text(samples[:2], RAW_COLUMNS[3:], quoting=csv.QUOTE_ALL).replace(
            "\r\n", "\r\n\r\n\n"
        ),
        "ragged.csv": 'trans_num,amt,AMT\nshort\na,1,2,3,4\n \n,\nb,"cut, of',
        "_late.csv": make_csv_text(samples[:10]),
        ".hidden.csv": make_csv_text(samples[5:9]),
        "header only.csv": make_csv_text([]),
        "empty.csv": "",
    }
    expected = []
    for name, text in files.items():
        header, *lines = [
            next(csv.reader([line])) for line in text.splitlines() if line
        ] or [[]]
        for record_no, values in enumerate(lines, 1):
            row = dict(zip(header, values))
            expected.append(
                {"file_name": name, "record_no": record_no}
                | {column: row.get(column) or None for column in RAW_COLUMNS}
            )
    records_df = deliver(
        files | {"unlisted.csv": make_csv_text(samples)}, make_manifest(files)
    ).records()
    # Simulate executors being added between query planning and execution.
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "17")
    try:
        assert_same_rows(records_df, expected)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_read_fails_if_file_is_modified_during_read(spark, tmp_path):
    text = make_csv_text([record("t1"), record("t2")])
    Path(tmp_path, "a.csv").write_bytes(text.encode())
    records_df = deliveries.FolderDelivery(
        str(tmp_path), make_df(spark, make_manifest({"a.csv": text}), MANIFEST_SCHEMA)
    ).records()
    Path(tmp_path, "a.csv").write_bytes(make_csv_text([record("t1")]).encode())
    with pytest.raises(PySparkException, match="changed while it was being read"):
        records_df.collect()


def test_validation_reports_a_million_categories_without_collecting_them(
    spark, workspace
):
    columns = {name: lit(value) for name, value in record("t1").items()} | {
        "category": col("id").cast("string")
    }
    digests_df = make_df(
        spark, [], "file_name string, actual_sha256 string, file_bytes long"
    )
    stub_delivery = SimpleNamespace(
        manifest=make_df(spark, [], MANIFEST_SCHEMA),
        records=lambda: spark.range(1_000_000).withColumns(columns),
        digests=lambda: digests_df,
    )
    assert (
        collect_by_key(validate_delivery(stub_delivery, workspace), "check_name")[
            "category_registry"
        ]["violations"]
        == 1_000_014
    )
    assert read_table(spark, workspace.report("categories")).count() == 1_000_000
    assert Path(workspace.report("validation.json")).stat().st_size < 5000


def test_checksum_audit_distinguishes_intact_modified_and_missing_files(
    deliver, every_file_is_large
):
    sent_files = {
        "large.csv": "é\r\n" * 500,
        "empty.csv": "",
        "changed.csv": "a\r\n",
        "lost.csv": "a",
        "small one.csv": "é",
    }
    received_files = {
        name: text for name, text in sent_files.items() if name != "lost.csv"
    } | {
        "changed.csv": "a\n",
        "LOST.csv": "a",
    }
    delivery = deliver(received_files, make_manifest(sent_files))
    audit = collect_by_key(
        raw_records.audit_checksums(delivery.manifest, delivery.digests()), "file_name"
    )
    assert {
        name: (row["status"], row["file_bytes"]) for name, row in audit.items()
    } == {
        "large.csv": ("ok", 2000),
        "empty.csv": ("ok", 0),
        "small one.csv": ("ok", 2),
        "changed.csv": ("mismatch", 2),
        "lost.csv": ("missing", None),
    }


def test_processing_keeps_first_valid_record_per_id_and_removes_pii(
    spark, deliver, workspace
):
    invalid_cases = [
        ("missing_value", {"job": "", "amt": "x"}),
        ("unreadable_value", {"amt": "1e3"}),
        ("unreadable_value", {"lat": " 40"}),
        ("unreadable_value", {"merch_long": "5."}),
        ("unreadable_value", {"city_pop": "1" * 19}),
        ("unreadable_value", {"is_fraud": "2"}),
        ("unreadable_value", {"trans_date_trans_time": "2019-02-29 00:00:00"}),
        ("unreadable_value", {"trans_date_trans_time": "2019-02-03 24:00:00"}),
        ("non_positive_amount", {"amt": "-0.0", "category": "other"}),
        ("unknown_category", {"category": "Home"}),
        ("outside_window", {"trans_date_trans_time": "2021-01-01 00:00:00"}),
    ]
    files = {
        "a.csv": make_csv_text(
            [
                *(record("t1", **overrides) for _, overrides in invalid_cases),
                record("t1", amt="3"),
            ]
        ),
        "b.csv": make_csv_text(
            [
                record("t1", amt="4"),
                record("t2", trans_date_trans_time="2019-01-01 00:00:00"),
            ]
        ),
    }
    valid_rows = rows(process_delivery(deliver(files), workspace))
    rejected_rows = rows(
        read_table(spark, workspace.rejected_records).orderBy("file_name", "record_no")
    )

    assert {row["transaction_id"]: row["amount"] for row in valid_rows} == {
        "t1": 3,
        "t2": 12.5,
    }
    assert [row["reason"] for row in rejected_rows] == [
        *(reason for reason, _ in invalid_cases),
        "duplicate_id",
    ]
    digest = hashlib.sha256(
        f"portfolio-v1:cust:{CARDHOLDER['cc_num']}".encode()
    ).hexdigest()
    assert {row["customer_id"] for row in valid_rows} == {f"cust_{digest[:20]}"}
    assert not {
        value for row in valid_rows + rejected_rows for value in row.values()
    } & set(CARDHOLDER.values())


def test_valid_delivery_passes_strict_validation(deliver, workspace):
    files = {
        "a.csv": make_csv_text(
            [
                record(name, category=name, is_fraud=str(int(name == "home")))
                for name in CATEGORIES
            ]
        )
    }
    checks_df = validate_delivery(
        deliver(files, make_manifest(files, expected_rows=14, expected_frauds=1)),
        workspace,
        strict=True,
    )
    assert [row["violations"] for row in rows(checks_df)] == [0] * 8


def test_strict_validation_reports_all_failures_before_raising(
    spark, deliver, workspace
):
    files = {
        "a.csv": make_csv_text(
            [
                record("t1", amt="0", job=""),
                record("t1", trans_date_trans_time="soon", category="other"),
            ]
        )
    }
    with pytest.raises(DeliveryError, match="time_window"):
        validate_delivery(
            deliver(
                files,
                make_manifest(
                    files, expected_sha256="0", expected_rows=5, expected_frauds=4
                ),
            ),
            workspace,
            strict=True,
        )
    report = read_json(spark, workspace.report("validation.json"))
    assert report["profile"]["records"] == 2
    assert report["violations"] == {
        "checksums": 1,
        "row_count": 3,
        "fraud_count": 4,
        "unique_ids": 1,
        "positive_amounts": 1,
        "no_nulls": 1,
        "category_registry": 14,
        "time_window": 1,
    }


def test_empty_delivery_fails_only_category_check(deliver, workspace):
    checks = rows(validate_delivery(deliver({}), workspace))
    assert len(checks) == 8
    assert [
        (row["check_name"], row["violations"]) for row in checks if not row["passed"]
    ] == [("category_registry", 14)]
