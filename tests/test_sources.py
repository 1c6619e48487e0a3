"""Tests for file I/O, schemas and scratch storage. All lines, valid or malformed, are synthetic."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from flowscope.plans.ingest import ingest_lines
from flowscope.sources import csv_files, datasets, scratch
from flowscope.sources.filesystem import Folder
from flowscope.sources.schemas import load_schema, get_required_fields
from flowscope.streaming import sinks
from tests.comparing import assert_same_rows

SCHEMA = StructType().add("id", "integer", nullable=False).add("note", "string")
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def make_line_rows(file_id, *lines):
    return [(file_id, line_no, text) for line_no, text in enumerate(lines, start=1)]


def test_load_schema_reads_multiline_json(spark, tmp_path):
    (tmp_path / "schema.json").write_text(json.dumps(SCHEMA.jsonValue(), indent=2))
    schema = load_schema(spark, str(tmp_path / "schema.json"))
    assert schema == SCHEMA and get_required_fields(schema) == ["id"]


def test_rejects_unsupported_file_extensions(spark):
    with pytest.raises(ValueError, match="flows.orc"):
        datasets.read_dataset(spark, "flows.orc")
    with pytest.raises(ValueError, match="flows"):
        datasets.stream_dataset(spark, "data.v2/flows", SCHEMA)


def test_csv_schema_inference_uses_all_values(spark, tmp_path):
    path = tmp_path / "flows, 100%.csv"
    path.write_text(
        'count,ttl,port,huge,"seen, first",mixed,blank\n'
        "1,64,443,1,2025-03-09T02:30:00.000001,1,\n"
        "\n"
        'count,ttl,port,huge,"seen, first",mixed,blank\n'
        ',64.0,0x1bb,9223372036854775808,,2025-03-09T02:30:00.000001,"",extra\n'
    )
    df = datasets.read_dataset(spark, str(path))
    assert dict(df.dtypes) == {
        "count": "bigint",
        "ttl": "double",
        "port": "string",
        "huge": "double",
        "seen, first": "timestamp_ntz",
        "mixed": "string",
        "blank": "string",
    }
    assert df.count() == 2 and df.first()["seen, first"] == datetime(
        2025, 3, 9, 2, 30, 0, 1
    )


def test_writes_one_file_per_file_id_regardless_of_line_count(spark, table, tmp_path):
    small = ["id,note", "", "1,a"]
    large = ["id,note", *(f"{i},b" for i in range(250_000))]
    path = tmp_path / "exports.csv"
    csv_files.write_lines_to_files(
        table(
            LINE_SCHEMA, (make_line_rows(1, *large) + make_line_rows(2, *small))[::-1]
        ),
        str(path),
    )

    def read_part_files(file_id):
        return [
            file.read_text().splitlines()
            for file in path.glob(f"file_id={file_id}/part-*")
        ]

    assert (read_part_files(1), read_part_files(2)) == ([large], [small])
    assert csv_files.read_header(csv_files.read_lines(spark, str(path))) == [
        "id",
        "note",
    ]


def test_streaming_single_file_ignores_sibling_files(spark, tmp_path):
    (tmp_path / "a, b.csv").write_text("id,note\n1,x\n,no id\n")
    (tmp_path / "other.csv").write_text("2,y\n")
    stream_df = datasets.stream_dataset(spark, str(tmp_path / "a, b.csv"), SCHEMA)
    output = str(tmp_path / "out")
    sinks.write_to_table(stream_df, output).awaitTermination()
    assert_same_rows(spark.read.parquet(output).collect(), [(1, "x"), (None, "no id")])


def test_ingest_accounts_for_every_line_and_overwrites_both_outputs(
    spark, table, tmp_path
):
    dataset = str(tmp_path / "flows.parquet")
    quarantine = str(tmp_path / "rejected.parquet")
    ingest_lines(
        table(LINE_SCHEMA, make_line_rows(1, "9,old", "old")),
        SCHEMA,
        dataset,
        quarantine,
    )
    lines = make_line_rows(2, "id,note", "1, a ", "  ", "id,note", "1.0,b", "1, a ")
    ingest_lines(table(LINE_SCHEMA, lines), SCHEMA, dataset, quarantine)
    assert_same_rows(
        spark.read.parquet(dataset).collect(), [(2, 2, 1, " a "), (2, 6, 1, " a ")]
    )
    assert_same_rows(spark.read.parquet(quarantine).collect(), [(2, 5, "1.0,b", "id")])


def test_overwrite_keeps_backup_and_failed_write_preserves_output(spark, tmp_path):
    output = Folder(spark, str(tmp_path / "model"))
    for version in ("first", "second"):
        with output.writing(replace=True) as staging_path:
            Path(staging_path).write_text(version)
    with pytest.raises(ZeroDivisionError), output.writing(replace=True) as staging_path:
        Path(staging_path).write_text("half")
        raise ZeroDivisionError
    assert (tmp_path / "model").read_text() == "second"
    assert [backup.read_text() for backup in tmp_path.glob("?model.*")] == ["first"]


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(scratch.SHARED_DIR_CONFIG_KEY)
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_preserves_unrelated_files(spark):
    other_job_dir = Path(spark.conf.get(scratch.SHARED_DIR_CONFIG_KEY)) / "another-job"
    other_job_dir.mkdir()
    scratch_dir = Path(scratch.new_scratch_path(spark, "table"))
    scratch_dir.mkdir(parents=True)
    scratch.remove_scratch(spark)
    assert other_job_dir.exists() and not scratch_dir.exists()


def test_scratch_path_requires_shared_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_DIR_CONFIG_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


@pytest.mark.parametrize("multiline", [False, True])
def test_header_option_skips_header_regardless_of_column_names(
    spark, tmp_path, multiline
):
    note = ' a,"b" \\' + "\r\n\r\n" * multiline
    path = tmp_path / "foreign.csv"
    options = csv_files.CsvOptions(header=True, multiline=multiline)
    path.mkdir()
    for i in (1, 2):
        escaped = note.replace('"', '""')
        (path / f"part{i}").write_text(
            f'Nr.,REMARK\n{i},"{escaped}"\n\n3,#\n', newline=""
        )
    expected = [(1, note), (2, note), (3, "#"), (3, "#")]
    assert_same_rows(
        datasets.read_dataset(spark, str(path), SCHEMA, options).collect(), expected
    )

    stream_df = datasets.stream_dataset(spark, str(path), SCHEMA, layout=options)
    sinks.write_to_table(stream_df, str(tmp_path / "table")).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")).collect(), expected)
