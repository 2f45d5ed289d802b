"""Parse the raw JSON responses of the metadata and database services."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from reelwright.functions.scoring import map_content_type
from reelwright.functions.similarity import Threshold, key_similarity
from reelwright.functions.text import title_key, trim
from reelwright.operators.keyed import last_per_key
from reelwright.schemas import DOCUMENT_FIELDS, DOUBLE, INT, LONG, TEXT, struct
from reelwright.settings import TitleKinds

# Columns extracted from the content database's query results.
DATASET_RECORD_SCHEMA = struct(
    content_id=LONG,
    imdb_id=TEXT,
    title=TEXT,
    title_fa=TEXT,
    year=INT,
    rate=DOUBLE,
    movie_status_id=INT,
    mpaa=TEXT,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEARCH_HITS_SCHEMA = ArrayType(struct(id=TEXT, type=TEXT, primaryTitle=TEXT))
_DATASET_BODY_SCHEMA = struct(
    data=struct(rows=ArrayType(ArrayType(TEXT)), cols=ArrayType(struct(name=TEXT)))
)


def succeeded() -> Column:
    """Return whether the HTTP status is 2xx; never null."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def is_json_object(body: Column) -> Column:
    """Return whether the body is exactly one complete JSON object; never null.

    Spark's parser ignores trailing content after the first value. Parsing the body as the first of two
    array elements forces all of it to be validated.
    """
    elements = F.from_json(
        F.concat(F.lit("["), body, F.lit(",{}]")),
        "array<struct<>>",
        _STRICT_JSON_OPTIONS,
    )
    trimmed = F.btrim(body, F.lit(" \t\r\n"))
    return F.coalesce(
        trimmed.startswith("{") & trimmed.endswith("}") & (F.size(elements) == 2),
        F.lit(False),
    )


def get_service_calls(responses: DataFrame, service: str) -> DataFrame:
    """Return a service's deduplicated calls, with a ``fault`` of 'http_error', 'unreadable' or null."""
    fault = F.when(~succeeded(), "http_error").when(
        ~is_json_object(F.col("body")), "unreadable"
    )
    return (
        responses.filter(F.col("service") == service)
        .distinct()
        .withColumn("fault", fault)
    )


def _valid_body() -> Column:
    return F.when(F.isnull("fault"), F.col("body"))


def _to_camel_case_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_camel_case_schema(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(
                re.sub("_(.)", lambda match: match[1].upper(), field.name),
                _to_camel_case_schema(field.dataType),
            )
            for field in data_type
        ]
    )


def parse_title_responses(responses: DataFrame) -> DataFrame:
    """Parse each 'title' response into an ``outcome`` and, if it is 'valid', the document fields."""
    schema = struct(**DOCUMENT_FIELDS)
    parsed = F.from_json(
        _valid_body(), _to_camel_case_schema(schema), _STRICT_JSON_OPTIONS
    ).cast(schema)
    has_required_fields = F.isnotnull("document.id") & F.isnotnull(
        "document.primary_title"
    )
    return (
        get_service_calls(responses, "title")
        .withColumn("document", parsed)
        .withColumns(
            {
                "outcome": F.coalesce(
                    "fault", F.when(has_required_fields, "valid").otherwise("invalid")
                ),
                "document": F.when(has_required_fields, F.col("document")),
            }
        )
        .select(
            "response_no",
            "request",
            "received_at",
            "http_status",
            "body",
            "outcome",
            "document.*",
        )
    )


def parse_dataset_responses(responses: DataFrame) -> DataFrame:
    """Parse the ``data`` of each 'dataset' response, or set ``fault`` to the reason it is missing."""
    data = F.from_json(_valid_body(), _DATASET_BODY_SCHEMA, _STRICT_JSON_OPTIONS)[
        "data"
    ]
    return (
        get_service_calls(responses, "dataset")
        .withColumn("data", data)
        .withColumn("fault", F.coalesce("fault", F.when(F.isnull("data"), "no_data")))
    )


def decode_dataset_rows(
    responses: DataFrame, schema: StructType = DATASET_RECORD_SCHEMA
) -> DataFrame:
    """Convert the value arrays of parsed 'dataset' responses to typed rows, using each response's column order."""
    names = F.transform(
        "data.cols",
        lambda column, i: F.coalesce(column["name"], F.concat(F.lit("col_"), i)),
    )
    # Positions are resolved once per response; a duplicate column name resolves to its last occurrence.
    position_exprs = [
        f"size(names) - int(nullif(array_position(reverse(names), '{name}'), 0))"
        for name in schema.names
    ]
    value_exprs = [
        f"try_cast(get(cells, positions[{index}]) AS {field.dataType.simpleString()}) AS `{field.name}`"
        for index, field in enumerate(schema)
    ]
    return (
        responses.select("response_no", "data.rows", names.alias("names"))
        .selectExpr(
            "response_no",
            "rows",
            "concat_ws(',', names) AS column_names",
            f"array({', '.join(position_exprs)}) AS positions",
        )
        .select(
            "response_no",
            "column_names",
            "positions",
            F.posexplode("rows").alias("row_index", "cells"),
        )
        .selectExpr("response_no", "row_index", "column_names", *value_exprs)
    )


def _score_search_responses(
    responses: DataFrame, threshold: Threshold, type_mapping: TitleKinds
) -> DataFrame:
    """Add the hits (``listed``), their ``scores`` and the best hit's ``match_position`` to each 'search' response."""
    parsed = F.from_json(
        "body",
        struct(results=_SEARCH_HITS_SCHEMA, titles=_SEARCH_HITS_SCHEMA),
        _STRICT_JSON_OPTIONS,
    )
    has_results = F.array_contains(F.json_object_keys("body"), "results")
    hits = F.when(
        F.isnull("fault"),
        F.when(has_results, parsed["results"]).otherwise(parsed["titles"]),
    )
    requested_type = F.when(F.col("content_type") == "movie", "movie").otherwise(
        "series"
    )

    def score_hit(hit: Column) -> Column:
        similarity = key_similarity("asked", title_key(hit["primaryTitle"]))
        return F.when(
            map_content_type(hit["type"], type_mapping) == requested_type, similarity
        )

    best_score = F.array_max("scores")
    match_position = (F.array_position("scores", F.col("similarity")) - 1).cast("int")
    return (
        get_service_calls(responses, "search")
        .withColumns(
            {"listed": F.coalesce(hits, F.array()), "asked": title_key("request")}
        )
        .withColumn("scores", F.transform("listed", score_hit))
        .withColumn("similarity", F.when(threshold.admits(best_score), best_score))
        .withColumns({"match_position": match_position, "has_results": has_results})
    )


def select_best_search_hits(
    responses: DataFrame,
    threshold: Threshold = Threshold(),
    type_mapping: TitleKinds = TitleKinds(),
) -> DataFrame:
    """For each 'search' response, select the hit of the requested content type with the most similar title.

    Ties are broken by response order, earliest first. All hits of a response are compared within a single row.
    """
    return _score_search_responses(responses, threshold, type_mapping).select(
        "response_no",
        F.size("listed").alias("hits"),
        F.size(F.array_compact("scores")).alias("candidates"),
        F.get("listed", "match_position")["id"].alias("match_id"),
        "match_position",
        "similarity",
    )


def get_latest_search_matches(
    responses: DataFrame,
    threshold: Threshold = Threshold(),
    type_mapping: TitleKinds = TitleKinds(),
) -> DataFrame:
    """Return the best ``hit`` of the latest non-empty response per ``content_type`` and trimmed ``request``.

    The hit is parsed as a document. A request is omitted if no hit in that response meets the similarity threshold.
    """
    raw_hits = F.from_json(
        "body", "results array<string>, titles array<string>", _STRICT_JSON_OPTIONS
    )
    best_hit = F.get(
        F.when(F.col("has_results"), raw_hits["results"]).otherwise(raw_hits["titles"]),
        "match_position",
    )
    non_empty = _score_search_responses(responses, threshold, type_mapping).filter(
        "size(listed) > 0"
    )
    non_empty = non_empty.select(
        "content_type",
        trim("request").alias("request"),
        "response_no",
        "similarity",
        best_hit.alias("hit"),
    )
    latest = last_per_key(non_empty, ["content_type", "request"], "response_no").filter(
        "similarity IS NOT NULL"
    )
    schema = struct(**DOCUMENT_FIELDS)
    return latest.drop("response_no").withColumn(
        "hit",
        F.from_json("hit", _to_camel_case_schema(schema), _STRICT_JSON_OPTIONS).cast(
            schema
        ),
    )
