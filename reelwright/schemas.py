"""Source table schemas and output file columns. IDs are always strings."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# Values of an import row's ``type``, and of the content database's ``movie_type_id``.
MOVIE_CODE, SERIES_CODE = 1, 2


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(*names: str) -> dict[str, DataType]:
    """Map each field name to the string type."""
    return dict.fromkeys(names, TEXT)


# Listing fields, in the column order of the provider's CSV export.
LISTING_FIELDS = {
    **texts("uid", "title", "title_en", "type", "serial_is_parent", "serial_parent_id"),
    "serial_episode": INT,
    "serial_season": INT,
    **texts(
        "genre",
        "country",
        "imdb_url",
        "cover_image_url",
        "background_image_url",
        "plot",
    ),
}

_INDEX_ENTRY_FIELDS = {
    **texts("id", "type", "primary_title", "original_title"),
    "start_year": INT,
    "end_year": INT,
    "rating": struct(aggregate_rating=DOUBLE, vote_count=LONG),
    "primary_image": struct(url=TEXT, width=INT, height=INT),
}
_PEOPLE = ArrayType(struct(display_name=TEXT, id=TEXT))
_CODED_NAMES = ArrayType(struct(name=TEXT, code=TEXT))

# Fields of a full document from the metadata service.
DOCUMENT_FIELDS = {
    **_INDEX_ENTRY_FIELDS,
    "genres": ArrayType(TEXT),
    "plot": TEXT,
    "directors": _PEOPLE,
    "writers": _PEOPLE,
    "stars": _PEOPLE,
    "origin_countries": _CODED_NAMES,
    "spoken_languages": _CODED_NAMES,
    "interests": ArrayType(struct(name=TEXT, id=TEXT)),
}

TABLE_SCHEMAS = {
    "provider_catalog": struct(row_no=LONG, **LISTING_FIELDS, listed_at=TIME),
    "catalog_drops": struct(
        record_no=LONG, file_name=TEXT, modified_at=TIME, csv_text=TEXT
    ),
    "import_ledger": struct(uri=TEXT, imported_at=TIME),
    "excluded_uids": struct(uid=TEXT),
    "excluded_parents": struct(parent_id=TEXT),
    "id_corrections": struct(row_no=LONG, uid=TEXT, correct_imdb=TEXT),
    "title_translations": struct(
        reply_no=LONG,
        title=TEXT,
        content_type=TEXT,
        raw_translation=TEXT,
        translated_at=TIME,
    ),
    "title_index": struct(**_INDEX_ENTRY_FIELDS, parent_id=TEXT),
    "title_details": struct(fetch_no=LONG, **DOCUMENT_FIELDS, fetched_at=TIME),
    "content_db": struct(
        content_id=LONG,
        **texts(
            "imdb_id",
            "tmdb_id",
            "title",
            "title_fa",
            "title_en",
            "title_enfa",
            "year",
            "release_data",
        ),
        **texts(
            "cover",
            "backdrop",
            "plot",
            "plot_fa",
            "rate",
            "vote_count",
            "mpaa",
            "duration",
        ),
        series_years=TEXT,
        movie_status_id=INT,
        movie_type_id=INT,
        **texts("price", "access_type", "created_at", "updated_at"),
    ),
    "service_responses": struct(
        response_no=LONG,
        **texts("service", "request", "content_type"),
        received_at=TIME,
        http_status=INT,
        elapsed_ms=INT,
        body=TEXT,
    ),
    "second_catalog": struct(title=TEXT, type=TEXT, rating=DOUBLE, audience=TEXT),
}

# Fields of both the movie and series import files.
IMPORT_FIELDS = {
    **texts("id", "title", "titleEn", "fileName"),
    "episodeNo": INT,
    "seasonNo": INT,
    "accessType": TEXT,
    "price": INT,
    **texts("quality", "url"),
    "sourceId": INT,
    **texts("ImdbId", "externalLink"),
    "type": INT,
    **texts("cover", "backdrop", "plot"),
}
