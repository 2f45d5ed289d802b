"""Test that dataset responses lose no columns or precision. All responses, including malformed ones, are synthetic."""

import json
from decimal import Decimal

from reelwright.plans.intake import run_schema_discovery
from reelwright.schemas import LONG, TEXT, struct
from tests.small_catalog import BASE_DATE
from tests.support import get_latest_run_dir, read_json, table, values

COLUMNS = '[{"name": "id"}, {"name": "title"}, {}, {"name": "Title"}, {"name": "extra"}, {"name": "title"}]'
CELLS = [
    "12345678901234567890123456789012345678901234",
    '"hidden by the later column of its name"',
    r'[1E2, "s\"n1\\", {"n": -0.1234567890123456789012345, "s": null}, false]',
    '"12"',
    '{"twice": 1, "twice": 2}',
    r'"[ \"-1\" ش\n]"',
    '"surplus"',
]


def make_response(body: str, status: int = 200, **overrides) -> dict:
    return {
        "service": "dataset",
        "request": "r",
        "received_at": BASE_DATE,
        "http_status": status,
        "body": body,
        **overrides,
    }


def test_schema_discovery_preserves_values_with_type_and_status(spark, tmp_path):
    rows_json = f'[[{", ".join(CELLS)}], ["7", 1, true, null, 1.5, 1984], []]'
    first = make_response(
        f'{{"data": {{"rows": {rows_json}, "cols": {COLUMNS}}}}}', response_no=1
    )
    second = make_response('{"data": {"cols": [{"name": "extra"}], "rows": [[20.25]]}}')
    responses = table(
        spark,
        "service_responses",
        [
            first,
            first,
            second,
            make_response("<html>"),
            make_response("{}"),
            make_response("", 503),
        ],
    )
    result_df = run_schema_discovery(
        responses, str(tmp_path), struct(id=LONG, title=TEXT)
    )

    checked_columns = "column_name", "status", "json_type", "text_value", "number_value"
    assert values(
        result_df.filter("response_no = 1 AND row_index < 2"),
        "row_index",
        *checked_columns,
    ) == [
        (0, "Title", "new", "string", "12", None),
        (0, "col_2", "unnamed", "array", None, None),
        (0, "extra", "new", "object", None, None),
        (0, "id", "declared", "number", None, float(CELLS[0])),
        (0, "title", "declared", "string", '[ "-1" ش\n]', None),
        (1, "Title", "new", "null", None, None),
        (1, "col_2", "unnamed", "boolean", None, None),
        (1, "extra", "new", "number", None, 1.5),
        (1, "id", "retyped", "string", "7", None),
        (1, "title", "retyped", "number", None, 1984.0),
    ]
    assert values(result_df.filter("row_index = 2"), "json_value") == ["null"] * 5

    def parse_json_losslessly(text: str):
        return json.loads(text, parse_float=Decimal, object_pairs_hook=list)

    json_by_column = dict(
        values(
            result_df.filter("response_no = 1 AND row_index = 0"),
            "column_name",
            "json_value",
        )
    )
    for name, position in {
        "id": 0,
        "col_2": 2,
        "Title": 3,
        "extra": 4,
        "title": 5,
    }.items():
        assert parse_json_losslessly(json_by_column[name]) == parse_json_losslessly(
            CELLS[position]
        )

    run_dir = get_latest_run_dir(tmp_path)
    stored_records = dict(
        values(
            spark.read.parquet(f"{run_dir}/records").filter("response_no = 1"),
            "row_index",
            "to_json(record)",
        )
    )
    assert json.loads(stored_records[1]) == {
        "id": "7",
        "col_2": True,
        "Title": None,
        "extra": 1.5,
        "title": 1984,
    }
    schema_df = spark.read.parquet(f"{run_dir}/schema").filter(
        "column_name = 'extra' AND json_type = 'number'"
    )
    assert values(schema_df, "status", "sql_type", "values", "replies") == [
        ("new", "DECIMAL(4,2)", 2, 2)
    ]
    metrics = read_json(run_dir / "metrics.json")
    assert (metrics["status"], metrics["error_count"], metrics["warning_count"]) == (
        "completed",
        3,
        3,
    )
