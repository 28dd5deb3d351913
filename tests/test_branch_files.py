import csv
import re
from datetime import date

import pytest

from ratewright.errors import MissingSourceError
from ratewright.insurance.branch_loads import (
    CLAIM_COLUMNS,
    POLICY_COLUMNS,
    POLICY_COLUMN_ALIASES,
)
from ratewright.plans import ingest
from tests import books
from tests.compare import assert_same_rows, output

# Synthetic test files, deliberately malformed.
LONG_REPORT = 'said ""stop"", ' * 20_000
CLAIM_FILES = {
    "office 1+2/ü%20.csv": "\r\n".join(
        [
            'remark,"claim_id",claim_amount,claim_date,injury_involved,accident_type,fraud_label',
            'x,1,"12.50",2024-02-29,TRUE," a, ""b"" ",-0',
            "",
            ',NA,N/A,"NaN",null,"",',
            'x,2,1.0,2024-01-01,true,"open,0',
            "x,3",
            "x,4,1e3,,,,",
            "x,5,,2023-02-29,,,",
            "x, 6,,,,,",
            "x,7,,,yes,,",
            "x,8,,,,,2147483648",
            'x,9,,,,5" dent,',
            f'x,10,,,,"{LONG_REPORT}",',
            " ",
            "x,11,,,,,,",
        ]
    ),
    "empty.csv": "",
    "header.csv": "claim_id\n",
    "no header.csv": "\n1\n1,2",
}
POLICY_FILES = {
    "good.csv": "net_premium,policy_no,premium,car_age,vehicle_class\n1,7,2.5,x,SUV\n1,8\n1,9,NA,3,\n",
    "no premium.csv": "policy_id,vehicle_age\n1,2\n3\n",
    "empty.csv": "",
}


def write_csv_files_table(tmp_path, kind: str, files: dict[str, str]) -> str:
    rows = [
        {"file_name": name, "file_kind": kind, "file_text": text}
        for name, text in files.items()
    ]
    return books.write(tmp_path / "sources", csv_files=rows)


def test_assigns_parse_status_to_each_claim_line(spark, tmp_path):
    source_dir = write_csv_files_table(tmp_path, "claims", CLAIM_FILES)
    lines = sorted(
        ingest.claim_files_ingest(spark, source_dir, output_dir=tmp_path).collect()
    )
    assert [line[:3] for line in lines[:2]] == [
        ("no header.csv", 2, "ok"),
        ("no header.csv", 3, "bad_fields"),
    ]
    by_line_no = {line.line_no: line for line in lines[2:]}
    expected = {
        "ok": [2, 4, 12, 13],
        "bad_fields": [5, 6, 14, 15],
        "bad_value": [7, 8, 9, 10, 11],
    }
    assert {
        status: [
            line_no for line_no, line in by_line_no.items() if line.status == status
        ]
        for status in expected
    } == expected
    assert by_line_no[2][3:] == (
        1,
        None,
        date(2024, 2, 29),
        ' a, "b" ',
        None,
        True,
        12.5,
        None,
        None,
        0,
    )
    assert by_line_no[12].accident_type == '5" dent'
    assert by_line_no[13].accident_type == LONG_REPORT.replace('""', '"')
    all_null_line_nos = [4, *expected["bad_value"], *expected["bad_fields"]]
    assert {
        value for line_no in all_null_line_nos for value in by_line_no[line_no][3:]
    } == {None}

    quarantined = {
        line.line_no: line.raw_line
        for line in output(spark, tmp_path, "quarantined_claim_lines").collect()
    }
    assert len(quarantined) == 10 and quarantined[6] == "x,3"
    assert output(spark, tmp_path, "branch_claims").count() == 5


def test_policy_files_are_standardised_or_rejected(spark, tmp_path, caplog):
    policies_df = ingest.policy_files_ingest(
        spark,
        write_csv_files_table(tmp_path, "policies", POLICY_FILES),
        output_dir=tmp_path,
    )
    assert sorted(policies_df.collect()) == [
        ("good.csv", 2, 7, None, None, "SUV", None, None, 2.5),
        ("good.csv", 4, 9, None, None, None, None, 3, None),
    ]
    assert output(spark, tmp_path, "quarantined_policy_lines").collect() == [
        ("good.csv", 3, "bad_fields", "1,8")
    ]
    rejected = sorted(output(spark, tmp_path, "refused_policy_files").collect())
    assert [file[:2] for file in rejected] == [
        ("empty.csv", "annual_premium"),
        ("empty.csv", "policy_id"),
        ("no premium.csv", "annual_premium"),
    ]
    assert rejected[1].names_tried == ["policy_id", "policy_number", "policy_no"]
    assert "refused_policy_files" in caplog.text


@pytest.mark.parametrize(
    ("job", "kind", "files"),
    [
        (ingest.claim_files_ingest, "claims", CLAIM_FILES),
        (ingest.policy_files_ingest, "policies", POLICY_FILES),
    ],
    ids=["claims", "policies"],
)
def test_directory_read_in_splits_matches_table_source(
    spark, spark_settings, tmp_path, job, kind, files
):
    files = files | {
        "long.csv": "policy_id,premium\n"
        + "".join(f"{key},1\r\n\n" for key in range(9000))
    }
    for name, text in files.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    expected = job(spark, write_csv_files_table(tmp_path, kind, files)).toArrow()
    spark_settings({"spark.sql.files.maxPartitionBytes": "20000"})
    assert_same_rows(job(spark, tmp_path / "in box", loose_files=True), expected)


def test_missing_source_error_includes_directory_name(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="nowhere"):
        ingest.claim_files_ingest(spark, tmp_path / "nowhere", loose_files=True)


def read_csv_records(source_dir: str, kind: str):
    """Yield (file name, line number, record keyed by header). The record is None if the field count is wrong."""
    for file in books.read(source_dir, "csv_files").to_pylist():
        header, *lines = csv.reader(re.split("\r?\n", file["file_text"]))
        for line_no, fields in enumerate(lines, start=2):
            if fields and file["file_kind"] == kind:
                record = (
                    dict(zip(header, fields, strict=True))
                    if len(fields) == len(header)
                    else None
                )
                yield file["file_name"], line_no, record


def parse_field(text: str, data_type: str):
    """Parse the text as the given data type and return (value, is_valid)."""
    parsers = {
        "string": (".*", str),
        "int": ("-?[0-9]+", int),
        "bigint": ("-?[0-9]+", int),
        "double": (r"-?[0-9]+(\.[0-9]+)?", float),
        "date": ("....-..-..", date.fromisoformat),
        "boolean": ("(?i)true|false", lambda value: value.lower() == "true"),
    }
    if text in ("", "NA", "N/A", "NaN", "null"):
        return None, True
    try:
        return parsers[data_type][1](re.fullmatch(parsers[data_type][0], text)[0]), True
    except (TypeError, ValueError):
        return None, False


def test_claim_file_ingest_matches_stdlib_csv_reader(spark, medium_book):
    expected = []
    for name, line_no, record in read_csv_records(medium_book, "claims"):
        parsed = [
            parse_field((record or {}).get(column, ""), data_type)
            for column, data_type in CLAIM_COLUMNS.items()
        ]
        status = (
            "bad_fields"
            if record is None
            else "ok" if all(is_valid for _, is_valid in parsed) else "bad_value"
        )
        expected.append(
            (
                name,
                line_no,
                status,
                *[value if status == "ok" else None for value, _ in parsed],
            )
        )
    assert sorted(ingest.claim_files_ingest(spark, medium_book).collect()) == sorted(
        expected
    )


def test_policy_file_ingest_matches_stdlib_csv_reader(spark, medium_book):
    expected = []
    for name, line_no, record in read_csv_records(medium_book, "policies"):
        reversed_aliases = [
            (column, alias)
            for column, aliases in POLICY_COLUMN_ALIASES.items()
            for alias in reversed(aliases)
        ]
        raw_values = {
            column: record[alias]
            for column, alias in reversed_aliases
            if alias in (record or ())
        }
        if {"policy_id", "annual_premium"} <= set(raw_values):
            values = [
                parse_field(raw_values.get(column, ""), data_type)[0]
                for column, data_type in POLICY_COLUMNS.items()
            ]
            expected.append((name, line_no, *values))
    assert sorted(ingest.policy_files_ingest(spark, medium_book).collect()) == sorted(
        expected
    )
