"""Keep every column of the database service's replies, declared or not, and tell how they depart from the declaration.

Typed decoding reads only the columns that it knows. Here each value keeps its own JSON type and text, and each record
becomes one VARIANT, so a column that the service adds or retypes is noticed, and can be read later without a new fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from reelwright.schemas import INT, LONG, struct, texts

# The columns that the replies are expected to have, with the types in which the content database stores them.
DECLARED_SCHEMA = struct(
    content_id=LONG,
    movie_status_id=INT,
    **texts("imdb_id", "title", "title_fa", "year", "rate"),
)

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_JSON_TYPES = {
    NumericType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType | MapType: "object",
}
# The type of a tagged value, by its first character.
_JSON_TYPE_BY_TAG = {
    "s": "string",
    "n": "number",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _get_json_type(declared: DataType) -> str:
    return next(
        (name for kind, name in _JSON_TYPES.items() if isinstance(declared, kind)),
        "string",
    )


def _map_lookup(key: Column, table: dict[str, str]) -> Column:
    return F.create_map(
        *(F.lit(text) for entry in table.items() for text in entry)
    ).cast("map<string, string>")[key]


def _add_type_tags(body: Column) -> Column:
    """Begin every string of a JSON text with 's', and turn every number into a string that begins with 'n'.

    Read as plain text, the string "12" could not be told from the number, and a long number would be rounded.
    """
    strings = F.regexp_replace(body, f'"({_STRING_TAIL_PATTERN})', '"s$1')
    return F.regexp_replace(
        strings,
        rf'\G((?:[^-"0-9]++|"{_STRING_TAIL_PATTERN})*+)([-+.0-9eE]++)',
        '$1"n$2"',
    )


def _strip_type_tags(json_text: Column) -> Column:
    return F.regexp_replace(
        json_text, f'"n([^"]*+)"|(")s({_STRING_TAIL_PATTERN})', "$1$2$3"
    )


def _describe_cell(column: Column, cell: Column, declared: dict[str, str]) -> Column:
    json_type = F.coalesce(
        _map_lookup(F.left(cell, F.lit(1)), _JSON_TYPE_BY_TAG), F.lit("null")
    )
    expected = _map_lookup(column["name"], declared)
    content = F.substr(cell, F.lit(2))
    status = (
        F.when(column["unnamed"], "unnamed")
        .when(expected.isNull(), "new")
        .when(cell.isNotNull() & (json_type != expected), "retyped")
        .otherwise("declared")
    )
    json_value = (
        F.when(json_type == "string", F.btrim(F.to_json(F.array(content)), F.lit("[]")))
        .when(json_type == "number", content)
        .otherwise(F.coalesce(_strip_type_tags(cell), F.lit("null")))
    )
    return F.struct(
        column["name"].alias("column_name"),
        status.alias("status"),
        json_type.alias("json_type"),
        F.when(json_type == "string", content).alias("text_value"),
        F.when(json_type == "number", content).cast("double").alias("number_value"),
        json_value.alias("json_value"),
    )


def describe_dataset_rows(
    replies: DataFrame, declared: StructType = DECLARED_SCHEMA
) -> DataFrame:
    """Return ``response_no``, ``row_index`` and the list of ``values`` for each row of parsed 'dataset' replies.

    There is a value per distinct column name of the reply, from its last position; a short row has nulls, and what a
    row has beyond its columns is ignored. Each has its ``json_type``, its ``text_value`` or ``number_value``, its
    exact ``json_value`` and a ``status``: 'unnamed', 'new', 'retyped' or 'declared', whichever applies first.
    """
    types = {field.name: _get_json_type(field.dataType) for field in declared}
    columns = """transform(coalesce(data.cols, array()),
        (col, place) -> struct(coalesce(col.name, 'col_' || place) AS name, col.name IS NULL AS unnamed, place))"""
    last_of_each = "filter(columns, col -> col.place = size(columns) - array_position(reverse(columns.name), col.name))"
    value_lists = F.from_json(
        _add_type_tags(F.col("body")), "sdata struct<srows: array<array<string>>>"
    )["sdata"]["srows"]
    rows = (
        replies.filter("fault IS NULL")
        .selectExpr("response_no", "body", f"{columns} AS columns")
        .selectExpr("response_no", "body", f"{last_of_each} AS columns")
        .select(
            "response_no",
            "columns",
            F.posexplode(value_lists).alias("row_index", "cells"),
        )
    )
    values = F.transform(
        "columns",
        lambda column: _describe_cell(column, F.get("cells", column["place"]), types),
    )
    return rows.select("response_no", "row_index", values.alias("values"))


def _to_variant(json_value: Column) -> Column:
    """What no VARIANT can hold, such as an object that repeats a name, is kept as its JSON text."""
    return F.coalesce(F.try_parse_json(json_value), json_value.cast("variant"))


def to_variant_records(described: DataFrame) -> DataFrame:
    """Turn each row's values into one VARIANT ``record``, to be read as in ``variant_get(record, '$.mpaa')``."""
    members = F.map_from_arrays(
        "values.column_name", F.transform("values.json_value", _to_variant)
    )
    return described.select(
        "response_no", "row_index", F.to_variant_object(members).alias("record")
    )


def explode_values(described: DataFrame) -> DataFrame:
    """Return a row per value."""
    return described.select("response_no", "row_index", F.inline("values"))


def summarize_observed_schema(values: DataFrame) -> DataFrame:
    """Count the ``values`` and ``replies`` per column name, JSON type and status, and find their ``sql_type``."""
    kind = ["column_name", "json_type", "status"]
    sql_type = F.schema_of_variant_agg(_to_variant(F.col("json_value"))).alias(
        "sql_type"
    )
    typed = values.groupBy(*kind).agg(sql_type, F.count("*").alias("values"))
    return typed.join(
        values.groupBy(*kind).agg(F.count_distinct("response_no").alias("replies")),
        kind,
    )
