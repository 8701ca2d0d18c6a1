"""Tests for validating and flattening station feeds. All malformed documents are synthetic."""

import pytest

from quayside.operators import station_feed
from quayside.plans import station_loads
from quayside.sinks.cell_store import CellStore
from quayside.sinks.quarantine import RejectedRowsError
from quayside.sources.files import read_json_lines
from tests.support import assert_rows_equal, at, get_physical_plan


def document(*stations):
    return '{"data": {"stations": [' + ", ".join(stations) + "]}}"


@pytest.fixture
def feed(frame):
    """Return a factory that builds feed lines whose IDs and fetch times, in seconds, increment from 0."""

    def build(*lines):
        rows = [(line_id, at(line_id), line) for line_id, line in enumerate(lines)]
        return frame(rows, "line_id bigint, fetched_ts timestamp, line string")

    return build


def test_line_is_classified_by_first_matching_validation_rule(feed):
    lines_by_verdict = {
        "bad_json": [
            "",
            "null",
            "[{}]",
            "{'data': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            '{"a": "\t"}',
            document("{}")[:-1],
            document('{"id": 1, "\\u0069d": 2}'),
            *(document() + suffix for suffix in (" x", "{}", ",1", "]", ",1]", "}")),
        ],
        "no_path": [
            "{}",
            '{"data": [1]}',
            '{"data": {"Stations": []}}',
            '{"data": {"stations": null}}',
        ],
        "not_array": ['{"data": {"stations": {}}}', '{"data": {"stations": "[]"}}'],
        "bad_element": [
            document("{}", element) for element in ("null", "1", "[]", '"{}"')
        ],
        "ok": [document(), f" \t{document('{}', '{}')} "],
    }
    expected = [
        (line, verdict) for verdict, lines in lines_by_verdict.items() for line in lines
    ]
    classified_df = station_feed.classify_feed_lines(
        feed(*(line for line, _ in expected))
    )
    assert_rows_equal(classified_df.select("line", "verdict"), expected)
    assert_rows_equal(classified_df.select("station_count").dropna(), [(0,), (2,)])


def test_fields_are_flattened_to_strings_regardless_of_name_or_type(feed):
    station = '{"a.b": "x\\n\\u00e9", "A": 1.50, "a": 2e3, "": 1e7, "n": null, "o": {"z": [true, 1.0], "b": -3}}'
    fields_df = station_feed.flatten_station_fields(feed(document("{}", station)))
    expected_by_field = {
        "a.b": "x\né",
        "A": "1.5",
        "a": "2000.0",
        "": "1.0E7",
        "n": None,
        "o": '{"z":[true,1.0],"b":-3}',
    }
    expected = [
        (1, name, text, f"{name} : {text or 'null'}")
        for name, text in expected_by_field.items()
    ]
    assert_rows_equal(fields_df.drop("line_id", "fetched_ts"), expected)


def test_edge_case_json_values_serialize_to_expected_strings(feed):
    expected_by_json = {
        "2e23": "2.0E23",
        "100000000000000000000000.0": "1.0E23",
        "-0": "-0",
        "-1.25e-5": "-1.25E-5",
        '["😀", {"n": -0, "t": true}, null, 1.50]': '["😀",{"n":-0,"t":true},null,1.5]',
        '["\\ud83d\\ude00"]': '["😀"]',
        '"[-0, 2e23]"': "[-0, 2e23]",
    }
    fields_df = station_feed.flatten_station_fields(
        feed(*(document(f'{{"value": {value}}}') for value in expected_by_json), "[-0")
    )
    assert_rows_equal(
        fields_df.select("line_id", "field_value"),
        list(enumerate(expected_by_json.values())),
    )


def test_json_is_parsed_once_per_line(feed):
    assert (
        get_physical_plan(station_feed.flatten_station_fields(feed(document()))).count(
            "parseJson"
        )
        == 1
    )


def test_status_columns_are_null_on_type_mismatch(workspace, feed):
    table = workspace.table("status")
    line = document(
        '{"id": "7", "bikes": 5, "docks": -1, "ok": true, "lat": 2}',
        '{"id": 92233720368547758070, "bikes": "5", "docks": 5.0, "ok": 1, "lat": "1.5"}',
        '{"id": 7.0, "Bikes": 5, "docks": 9223372036854775808, "ok": "true", "lat": 1e-1}',
    )
    station_loads.load_status_table(feed(line), table, workspace.quarantine())
    expected = [
        ("7", 5, -1, True, 2.0),
        ("92233720368547758070", None, None, None, None),
        (None, None, None, None, 0.1),
    ]
    assert_rows_equal(
        table.read().select("station_id", "bikes", "docks", "is_ok", "lat"), expected
    )


@pytest.mark.parametrize("lines_before", [0, 200])
def test_preview_finds_first_station_after_invalid_and_empty_documents(
    feed, lines_before
):
    lines_df = feed(
        *["junk"] * lines_before,
        document(),
        document('{"id": 1}', '{"id": 2}'),
        document('{"id": 3}'),
    )
    preview_df = station_feed.preview_first_station(lines_df.repartition(3), "line_id")
    assert_rows_equal(
        preview_df.select("line_id", "printed"), [(lines_before + 1, "id : 1")]
    )


def test_cell_upsert_keeps_previous_value_when_later_field_is_null(workspace, feed):
    store = CellStore(workspace.table("cells"))
    quarantine = workspace.quarantine()
    first_line = document(
        '{"id": "a", "bikes": 9, "note": "x"}',
        '{"id": 5, "bikes": 1}',
        '{"id": "", "bikes": 1}',
    )
    station_loads.upsert_station_cells(
        feed(first_line, document('{"id": "a", "bikes": 2, "note": null}'), "{"),
        store,
        quarantine,
    )
    assert_rows_equal(
        store.read_text(), [("a", "bikes", "2", at(1)), ("a", "note", "x", at(0))]
    )
    assert_rows_equal(
        quarantine.table.read().drop("load_id"), [(2, at(2), "{", "bad_json")]
    )


def test_invalid_file_lines_are_quarantined_or_raise_in_strict_mode(
    spark, workspace, tmp_path
):
    (tmp_path / "feed.json").write_text(
        "\n".join(["{}", document('{"id": "72"}'), "<html>"])
    )
    quarantine = workspace.quarantine()
    fields_df = station_loads.flatten_feed_files(spark, str(tmp_path), quarantine)
    assert_rows_equal(fields_df.select("line_no", "printed"), [(2, "id : 72")])
    assert_rows_equal(
        quarantine.table.read().select("line_no", "line", "verdict"),
        [(1, "{}", "no_path"), (3, "<html>", "bad_json")],
    )
    with pytest.raises(RejectedRowsError):
        station_loads.flatten_feed_files(
            spark, str(tmp_path), workspace.quarantine(strict=True)
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_json_lines(spark, str(tmp_path), "data string").collect()
