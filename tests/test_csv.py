"""Tests for CSV parsing, type inference and loading. The malformed lines are synthetic test data."""

import itertools
import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.csv_fields import split_fields
from quayside.operators.csv_detection import infer_types
from quayside.operators.csv_records import parse_lines
from quayside.plans import csv_autodetect, csv_loads
from quayside.queries.csv_files import csv_autodetect_load
from quayside.session import sql_setting
from quayside.sinks.tables import SchemaMismatchError
from quayside.sources.files import read_csv
from quayside.sources.schema_files import parse_schema, parse_valid_schemas
from tests.support import assert_rows_equal, at, to_multiset, run_sql, utc

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
SECONDS_PER_DAY = 86_400
VALUE_PARSERS = {
    "bigint": int,
    "double": float,
    "boolean": lambda text: {"true": True, "false": False}[text.lower()],
    "timestamp": datetime.fromisoformat,
    "string": str,
}


def schema(**types):
    """Build a parsed schema from field names and types. A trailing ``!`` marks a field as required."""
    fields = [
        {
            "name": name,
            "type": field_type.rstrip("!"),
            "mode": "REQUIRED" if field_type.endswith("!") else "NULLABLE",
        }
        for name, field_type in types.items()
    ]
    return parse_schema(json.dumps(fields))


def make_line_rows(file_id, *lines):
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def reference_split_line(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(frame):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('\\", ', repeat=size)
    ]
    lines += ['"' + 'ab""' * 50_000 + '"', '"a",' * 20_000, '"a"\u2028']
    split_df = frame([(line,) for line in lines], "line string").select(
        "line", split_fields(F.col("line"))
    )
    assert_rows_equal(split_df, [(line, reference_split_line(line)) for line in lines])


def test_parse_lines_reports_first_validation_failure(frame):
    schemas = {
        "v1": schema(note="STRING", id="INT64!"),
        "v2": schema(id="INT64", day="DATE"),
    }
    expected = [
        ("v1", '"a,""b""",+7', "ok", 7, 'a,"b"'),
        ("v1", '"","-9223372036854775808"', "ok", -(2**63), None),
        ("v2", ",2016-02-29", "ok", None, None),
        (None, "a,1", "no_schema", None, None),
        ("v9", 'a"', "no_schema", None, None),
        ("v1", 'a"', "quoting", None, None),
        ("v1", "", "field_count", None, None),
        ("v1", 'a,""', "required", None, None),
        ("v1", "a, 1", "type", None, None),
        ("v1", "a,1.0", "type", None, None),
        ("v1", "a,٣", "type", None, None),
        ("v1", "a,9223372036854775808", "type", None, None),
        ("v2", "1,2018-02-29", "type", None, None),
    ]
    lines_df = frame([row[:2] for row in expected], "schema_name string, line string")
    parsed_df = parse_lines(
        lines_df, schemas, StructType.fromDDL("id bigint, note string")
    )
    assert_rows_equal(
        parsed_df.select("schema_name", "line", "verdict", "record.*"), expected
    )


def test_invalid_schema_files_are_skipped(frame):
    files = {
        "good": '[{"name": "id", "type": "integer"}]',
        "cut": '[{"name": "id"',
        "empty": "[]",
        "unknown type": '[{"name": "id", "type": "GEOGRAPHY"}]',
        "unknown mode": '[{"name": "id", "type": "INT64", "mode": "REPEATED"}]',
        "name twice": '[{"name": "id", "type": "INT64"}, {"name": "ID", "type": "INT64"}]',
    }
    assert list(
        parse_valid_schemas(
            frame(files.items(), "schema_name string, schema_json string")
        )
    ) == ["good"]


def test_infers_narrowest_compatible_type_per_column(frame):
    lines = make_line_rows(
        1,
        "1,1,TRUE,2018-11-18T10:00:00Z,1,,9223372036854775808",
        "-2,2e-3,false,2018-11-18T10:00:00.5Z,true",
        'x,x,x,x,"broken',
    )
    types = ["INT64", "FLOAT64", "BOOL", "TIMESTAMP", "STRING", "STRING", "FLOAT64"]
    assert_rows_equal(
        infer_types(frame(lines, LINE_SCHEMA)),
        list(zip(range(1, 8), types, [2, 2, 2, 2, 2, 0, 1], strict=True)),
    )


def test_schema_inference_uses_header_pads_short_lines_and_rejects_malformed_lines(
    workspace, frame
):
    table = workspace.table("detected")
    quarantine = workspace.quarantine()
    lines = make_line_rows(
        1, "id,seen", "1,2018-11-18T10:00:00Z,true", '2,"'
    ) + make_line_rows(2, "3")
    inferred_schema = csv_autodetect.load_with_inferred_schema(
        frame(lines, LINE_SCHEMA), table, quarantine
    )
    assert (
        inferred_schema.simpleString()
        == "struct<id:bigint,seen:timestamp,field_3:boolean>"
    )
    assert_rows_equal(
        table.read(),
        [(1, 2, 1, utc("2018-11-18T10:00:00"), True), (2, 1, 3, None, None)],
    )
    assert_rows_equal(
        quarantine.table.read().select("line", "reason"), [('2,"', "quoting")]
    )


def test_detects_quoted_header_and_quarantines_line_with_too_many_fields(
    workspace, frame
):
    table = workspace.table("detected")
    quarantine = workspace.quarantine()
    lines = make_line_rows(1, '"id","first name"', *["1,ann"] * 20, "," * 20_000)
    inferred_schema = csv_autodetect.load_with_inferred_schema(
        frame(lines, LINE_SCHEMA), table, quarantine
    )
    assert inferred_schema.simpleString() == "struct<id:bigint,first_name:string>"
    assert_rows_equal(
        quarantine.table.read().select("line_no", "reason"), [(22, "field_count")]
    )


def test_parses_only_requested_schemas_from_many_files(frame):
    files = [
        (f"v{version}", '[{"name": "id", "type": "INT64"}]') for version in range(1500)
    ]
    assert list(
        parse_valid_schemas(
            frame(files, "schema_name string, schema_json string"), ["v7", "absent"]
        )
    ) == ["v7"]


def test_read_csv_enforces_required_fields_and_splits_files_without_multiline_records(
    spark, tmp_path
):
    (tmp_path / "long.csv").write_text("1,a\n" * 5000)
    (tmp_path / "breaks.csv").write_text('2,"b\nc"\n,d\n')
    with sql_setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
        df = read_csv(
            spark,
            str(tmp_path),
            schema(id="INT64", note="STRING"),
            quoted_line_breaks=True,
        )
        assert_rows_equal(df, [*[(1, "a")] * 5000, (2, "b\nc"), (None, "d")])
        assert df.select(F.spark_partition_id()).distinct().count() > 4
    with pytest.raises(Exception, match="required field id"):
        read_csv(
            spark,
            str(tmp_path),
            schema(id="INT64!", note="STRING"),
            quoted_line_breaks=True,
        ).collect()


def test_schema_inference_preserves_all_values(spark, rough_data):
    sql = """
        SELECT file_id, line_no, line FROM csv_lines JOIN landed_files USING (file_id)
        WHERE file_kind = 'csv' AND schema_name IS NULL
    """
    loaded_df = csv_autodetect_load(spark, rough_data)
    parsers = [VALUE_PARSERS[sql_type] for _, sql_type in loaded_df.dtypes[2:]]
    expected = []
    for file_id, line_no, line in to_multiset(run_sql(sql, rough_data)):
        if (fields := reference_split_line(line)) is not None:
            values = [
                parse(field) if field else None
                for parse, field in itertools.zip_longest(parsers, fields)
            ]
            expected.append((file_id, line_no, *values))
    assert_rows_equal(loaded_df, expected)


def test_first_line_is_not_header_when_all_columns_are_strings(workspace, frame):
    table = workspace.table("detected")
    csv_autodetect.load_with_inferred_schema(
        frame(make_line_rows(1, "ann,bo", "cy,di"), LINE_SCHEMA),
        table,
        workspace.quarantine(),
    )
    assert_rows_equal(
        table.read().select("field_1", "field_2"), [("ann", "bo"), ("cy", "di")]
    )


def test_schema_evolution_adds_columns_and_rejects_type_changes(workspace, frame):
    table = workspace.table("events")
    quarantine = workspace.quarantine()
    schemas = {
        "v1": schema(event_id="INT64"),
        "v2": schema(retries="INT64", event_id="INT64"),
        "v3": schema(origin="STRING", retries="STRING"),
    }
    lines_df = frame(
        make_line_rows(1, "10")
        + make_line_rows(2, "3,20", "x,30")
        + make_line_rows(3, "web,many"),
        LINE_SCHEMA,
    )

    def load_file(file_id):
        uploads_df = frame(
            [(file_id, f"v{file_id}")], "file_id bigint, schema_name string"
        )
        csv_loads.load_with_schema_evolution(
            lines_df, uploads_df, schemas, table, quarantine
        )

    load_file(1)
    load_file(2)
    with pytest.raises(SchemaMismatchError, match="retries"):
        load_file(3)
    assert_rows_equal(
        table.read(),
        [(1, 1, "v1", 10, None, None, None), (2, 1, "v2", 20, None, None, 3)],
    )
    assert_rows_equal(
        quarantine.table.read().drop("load_id"), [(2, 2, "v2", "x,30", "type")]
    )


def test_reads_trusted_files_with_explicit_or_inferred_schema(spark, tmp_path):
    (tmp_path / "good.csv").write_text('1,"a,""b""",2019-02-16\n2,,2019-02-17\n')
    (tmp_path / "bad.csv").write_text("x,a,b\n")
    explicit_schema = schema(event_id="INT64", message="STRING", event_ts="STRING")
    valid_path = str(tmp_path / "good.csv")
    assert_rows_equal(
        read_csv(spark, valid_path, explicit_schema),
        [(1, 'a,"b"', "2019-02-16"), (2, None, "2019-02-17")],
    )
    assert_rows_equal(
        read_csv(spark, valid_path),
        [(1, 'a,"b"', date(2019, 2, 16)), (2, None, date(2019, 2, 17))],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, [valid_path, str(tmp_path / "bad.csv")], explicit_schema
        ).collect()
