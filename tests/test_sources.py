"""Tests for CSV I/O, stored tables and scratch paths. All edge-case strings are synthetic."""

import math
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from riskloom.plans import intake
from riskloom.queries import files_sql
from riskloom.sources import files, workspace
from riskloom.sources.csv_files import read_delivered_csv
from riskloom.sources.csv_lines import read_lines
from riskloom.sources.literal import create_local_dataframe
from riskloom.sources.store import CsvExport, KeyedTable, StoredTable
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    session_setting,
)


@settings(max_examples=10, deadline=None)
@example(
    [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        '"',
        '""',
        "\\",
        '\\"',
        "NA",
        "null",
        "#x",
        "﻿x",
        "a\0b",
        "x" * 50_000,
    ]
)
@given(
    st.lists(st.text(' ,"\\\n\r\t#aé', min_size=1, max_size=6), min_size=1, max_size=60)
)
def test_csv_export_round_trips_strings(spark, tmp_path_factory, texts):
    df = create_local_dataframe(
        spark,
        ((text, n, text) for n, text in enumerate(texts)),
        "first string, id int, last string",
    )
    export = CsvExport(spark, str(tmp_path_factory.mktemp("export") / "t.csv"))
    export.replace(df)
    assert collect_sorted_rows(export.read()) == collect_sorted_rows(df)


def test_csv_export_round_trips_numbers_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2),
        (1, math.inf),
        (2, -math.inf),
        (3, None),
        (4, 5e-324),
        (None, 2e23),
    ]
    df = create_local_dataframe(spark, rows, "id bigint, x double")
    export = CsvExport(spark, str(tmp_path / "t.csv"))
    export.replace(df)
    export.replace(df)
    assert collect_sorted_rows(export.read()) == collect_sorted_rows(df)
    assert {
        file.read_text().splitlines()[0] for file in Path(export.path).glob("*.csv")
    } == {"id,x"}


def test_external_reader_sees_only_latest_successful_export(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path / "t.csv"))
    for start_id in (0, 100):
        export.replace(spark.range(start_id, start_id + 10))
        with pytest.raises(Exception, match="disk full"):
            export.replace(
                spark.range(50).selectExpr(
                    "if(id < 40, id, raise_error('disk full')) AS id"
                )
            )
        actual_df = spark.read.csv(
            export.path, header=True, inferSchema=True, recursiveFileLookup=True
        )
        assert collect_sorted_rows(actual_df) == [
            (n,) for n in range(start_id, start_id + 10)
        ]


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not an export"):
        CsvExport(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "second_file",
    ["MONTH,ID,STATE\n-2,200,late\n", "ID,MONTH,STATE\n1,-1,late, 30 days\n"],
)
def test_csv_read_fails_on_header_mismatch_or_extra_fields(
    spark, tmp_path, second_file, multi_line
):
    (tmp_path / "a.csv").write_text("ID,MONTH,STATE\n100,-1,paid\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delivered_csv(
            spark, str(tmp_path), "id bigint, month bigint", multi_line
        ).collect()


@pytest.mark.parametrize("schema", ["id bigint, state string", None])
def test_csv_read_preserves_newlines_in_quoted_fields(spark, tmp_path, schema):
    (tmp_path / "a.csv").write_text(
        'ID,STATE\r\n1,"two\nlines"\r\n2,paid\r\n', newline=""
    )
    assert collect_sorted_rows(read_delivered_csv(spark, str(tmp_path), schema)) == [
        (1, "two\nlines"),
        (2, "paid"),
    ]


def test_read_lines_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path
):
    names = ["day=1/a.csv", "day=2 + 100%/a.csv"]
    for name in names:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("header\nrecord\n")
    expected = [
        (name, *line) for name in names for line in enumerate(["header", "record"])
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == expected


def test_csv_read_parses_null_markers_and_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text(
        'NAME,ID,DAYS,RATE,EMPTY\nXNA,1,-3.0,NA,\n"a, b",2,None,inf,null\nN/A,3,4,1e2,\n'
    )
    typed_df = read_delivered_csv(
        spark, str(path), "id bigint, days bigint, rate double, name string"
    )
    assert collect_sorted_rows(typed_df) == [
        (1, -3, None, "XNA"),
        (2, None, math.inf, "a, b"),
        (3, 4, 100, None),
    ]
    inferred_types = [dtype for _, dtype in read_delivered_csv(spark, str(path)).dtypes]
    assert inferred_types == ["string", "bigint", "double", "double", "double"]
    with pytest.raises(ValueError, match="lacks the columns other"):
        read_delivered_csv(spark, str(path), "id bigint, other double")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_delivered_csv(spark, str(path), "name double").collect()


@pytest.mark.parametrize("declared", [True, False])
def test_read_table_excludes_target_from_application_test(
    spark, tiny_folder, tmp_path, declared
):
    pd.read_parquet(f"{tiny_folder}/application_train.parquet").to_parquet(
        tmp_path / "application_test.parquet"
    )
    assert (
        "target"
        not in read_table(
            spark, str(tmp_path), "application_test", declared=declared
        ).columns
    )


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(2000)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines) + "\r\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
            ("a.csv", n, line) for n, line in enumerate(lines)
        ]


def test_ingest_folder_routes_rows_to_accepted_and_quarantine_tables(
    spark, small_folder, tmp_path
):
    lines_pdf = pd.read_parquet(f"{small_folder}/application_csv.parquet").sort_values(
        "line_no"
    )
    (tmp_path / "in").mkdir()
    for name, file_pdf in lines_pdf.groupby("file_name"):
        (tmp_path / "in" / name).write_text(
            "\n".join(file_pdf.line_text) + "\n", encoding="utf-8"
        )
    intake.ingest_folder(spark, str(tmp_path / "in"), str(tmp_path))

    parsed_sql = f"({files_sql.PARSED_APPLICATIONS})"
    expected_sql_by_table = {
        intake.ACCEPTED_TABLE: f"SELECT * EXCLUDE (line_id, problem) FROM {parsed_sql} WHERE problem IS NULL",
        intake.QUARANTINE_TABLE: f"""SELECT file_name, line_no, problem, line_text
            FROM {parsed_sql} JOIN application_csv USING (line_id) WHERE problem IS NOT NULL""",
    }
    for name, sql in expected_sql_by_table.items():
        assert_same_rows(
            StoredTable(spark, str(tmp_path / name)).read().toArrow(),
            run_sql(small_folder, sql),
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(50).selectExpr(
                "if(id < 40, id, raise_error('disk full')) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_publish_view_exposes_latest_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"))
    for num_rows in (3, 5):
        table.replace(spark.range(num_rows))
        table.publish_view("default.published_rows")
        assert spark.table("published_rows").count() == num_rows


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    expected = {}
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 3).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            progress=batch_id,
        )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert (collect_sorted_rows(table.read()), table.progress()) == (
            list(expected.items()),
            batch_id,
        )
    assert collect_sorted_rows(table.read(matching=spark.range(1, 3))) == [
        (1, 1),
        (2, 2),
    ]


def test_single_key_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    table.upsert(spark.range(0).selectExpr("id", "0 AS batch"), progress=0)
    assert table.read().collect() == []
    table.upsert(spark.range(1000).selectExpr("id", "1 AS batch"), progress=1)
    files_before = set(table.read().inputFiles())
    affected_files = set(table.read(matching=spark.range(1)).inputFiles())
    table.upsert(spark.range(1).selectExpr("id", "2 AS batch"), progress=2)
    assert (len(files_before), len(affected_files)) == (table.buckets, 1)
    assert files_before - set(table.read().inputFiles()) == affected_files
    assert collect_sorted_rows(table.read()) == [
        (0, 2),
        *((n, 1) for n in range(1, 1000)),
    ]


def test_upsert_leaves_no_duplicate_keys_in_current_data_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", buckets=2)
    for batch_id, num_rows in enumerate((4, 2)):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "nullif(id, 0) AS id", f"{batch_id} AS batch"
            ),
            progress=batch_id,
        )
    stored_rows = spark.read.parquet(*table.read().inputFiles()).orderBy("id").collect()
    assert stored_rows == [(None, 1), (1, 1), (2, 0), (3, 0)]


def test_create_file_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_file(spark, str(tmp_path / "a"), b"first")
    with pytest.raises(FileExistsError):
        files.create_file(spark, str(tmp_path / "a"), b"second")
    assert files.read_bytes(spark, str(tmp_path / "a")) == b"first"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(cluster_session)
