"""Tests for running the feature job on raw CSV deliveries. The malformed files are synthetic test data."""

import csv
import io
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.plans.intake import ingest_deliveries
from riskloom.queries import datasets, datasets_sql
from riskloom.sources.csv_deliveries import read_delivered_files
from riskloom.sources.csv_files import NULL_MARKERS
from riskloom.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}


def parse_value(text, dtype):
    if text in ("", *NULL_MARKERS):
        return None
    if dtype == "string":
        return text
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) or (
        dtype != "double" and Decimal(text) % 1
    ):
        raise ValueError(text)
    return float(text) if dtype == "double" else int(Decimal(text))


def parse_reference_records(content, column_types, required_columns):
    """Parse CSV content with Python's csv module, yielding each record or None if it should be quarantined."""
    header, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
    for fields in records:
        raw_values = dict(zip(map(str.lower, header), fields))
        try:
            row = {
                name: parse_value(raw_values.get(name, ""), dtype)
                for name, dtype in column_types.items()
            }
            yield (
                row
                if len(fields) <= len(header)
                and None not in map(row.get, required_columns)
                else None
            )
        except ValueError:
            yield None


def test_dataset_from_csv_matches_reference_sql_on_parsed_records(
    spark, tiny_folder, tmp_path
):
    files = pq.read_table(f"{tiny_folder}/credit_csv.parquet").to_pylist()
    rejected_count = 0
    for name, schema in SCHEMAS.items():
        column_types = dict(field.split() for field in schema.split(","))
        contents = (
            file["content"]
            for file in files
            if file["table_name"] == name != "application_test"
        )
        rows = [
            row
            for content in contents
            for row in parse_reference_records(
                content, column_types, REQUIRED_COLUMNS[name]
            )
        ]
        rejected_count += rows.count(None)
        arrow_schema = pa.schema(
            (column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()
        )
        pq.write_table(
            pa.Table.from_pylist([*filter(None, rows)], arrow_schema),
            tmp_path / f"{name}.parquet",
        )
    statement = f"SELECT *, {rejected_count}::BIGINT AS rejected_records FROM ({datasets_sql.FULL_DATASET_DESCRIPTION})"
    assert rejected_count > 0
    assert_same_rows(
        datasets.dataset_from_csv(spark, tiny_folder).toArrow(),
        run_sql(str(tmp_path), statement),
    )


def test_ingestion_uses_per_file_headers_and_quarantines_invalid_records(
    spark, tmp_path
):
    contents = {
        "1/a.csv": 'SK_ID_BUREAU,MONTHS_BALANCE,MONTH_STATUS\n1,-1,"a\r\nb, ""c"""\n\n1,-1,late, 30 days\n2\n2\n3,5"\n',
        "2/a.csv": '﻿remark,months_balance,"sk_id_bureau"\r\n"x\ny",-2.0,2e2\r\n,1.5,4\r\n,NA,five\r\n,NA,6',
        "3/a.csv": "SK_ID_BUREAU",
    }
    contents_by_path = {
        f"in/bureau_balance/{name}": content for name, content in contents.items()
    }
    for name, content in (
        contents_by_path | {"in/bureau/a.csv": "SK_ID_BUREAU,SK_ID_CURR\n,7\n"}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content, "utf-8", newline="")
    files = read_delivered_files(spark, str(tmp_path / "in"))
    tables, quarantine = ingest_deliveries(
        files, ["bureau_balance", "bureau"], str(tmp_path)
    )

    expected = [
        (1, -1, 'a\r\nb, "c"'),
        (2, None, None),
        (2, None, None),
        (6, None, None),
        (200, -2, None),
    ]
    assert (
        collect_sorted_rows(tables["bureau_balance"]),
        tables["bureau"].count(),
    ) == (expected, 0)
    assert collect_sorted_rows(quarantine.read()) == [
        ("bureau", "bureau/a.csv", "missing_value", ",7"),
        (
            "bureau_balance",
            "bureau_balance/1/a.csv",
            "extra_fields",
            "1,-1,late, 30 days",
        ),
        ("bureau_balance", "bureau_balance/1/a.csv", "quoting", '3,5"'),
        ("bureau_balance", "bureau_balance/2/a.csv", "number", ",1.5,4"),
        ("bureau_balance", "bureau_balance/2/a.csv", "number", ",NA,five"),
    ]
