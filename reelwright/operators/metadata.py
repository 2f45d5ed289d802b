"""Look up external metadata by id, falling back to title search, and flatten the matched records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import link_id, service_id
from reelwright.functions.scoring import search_confidence
from reelwright.functions.similarity import Threshold, key_similarity
from reelwright.functions.text import (
    clean_title,
    clean_value,
    is_present,
    format_named_list,
    title_key,
)
from reelwright.operators.keyed import (
    last_per_key,
    lookup,
    prefilter_by_bloom,
    union_all,
    with_position,
)
from reelwright.operators.title_search import (
    QUERY,
    find_best_matches,
    build_searchable_entries,
)
from reelwright.operators.translations import REQUEST_KEYS, get_usable_translations
from reelwright.runtime.staging import materialize
from reelwright.schemas import DOCUMENT_FIELDS, TEXT
from reelwright.settings import EnrichmentSettings, TitleKinds

BY_ID, BY_TITLE = "imdb_id", "title_search"
# The document columns that a lookup reads.
DOCUMENT_HEAD = ["id", "primary_title", "type", "start_year", "fetch_no", "fetched_at"]
# The subset needed to identify the latest document.
_DOCUMENT_KEY = ["id", "fetch_no", "fetched_at"]


@dataclass(frozen=True)
class MetadataSources:
    """The metadata service's search index, its fetched documents, and the stored title translations."""

    index: DataFrame
    details: DataFrame
    translations: DataFrame

    def details_for(self, rows: DataFrame, title_id: Column) -> DataFrame:
        """Return a superset of the documents that match the rows' ``title_id``."""
        return self.details

    def translations_for(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the translation responses for the rows' ``title``."""
        return self.translations

    def entries_for(self, queries: DataFrame, type_mapping: TitleKinds) -> DataFrame:
        """Return a superset of the searchable entries that match the queries."""
        return build_searchable_entries(self.index, type_mapping)


def filter_valid_documents(details: DataFrame) -> DataFrame:
    """Keep the fetched documents that have an id and a title."""
    return details.filter("id IS NOT NULL AND primary_title IS NOT NULL")


def get_latest_documents(
    details: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the given ``columns`` of the most recently fetched valid document for each id."""
    return last_per_key(
        filter_valid_documents(details).select(*columns),
        ["id"],
        F.struct("fetched_at", "fetch_no"),
    )


def with_document(
    rows: DataFrame,
    details: DataFrame,
    title_id: Column,
    document_cols: Sequence[str] = DOCUMENT_HEAD,
) -> DataFrame:
    """Add a ``document`` struct with the ``document_cols`` of the latest document for ``title_id``, or null.

    Only those columns are shuffled; the full document can be retrieved by its id and ``fetch_no``.
    """
    latest_docs = get_latest_documents(details, document_cols)
    latest_docs = latest_docs.select(
        F.col("id").alias("_document_id"), F.struct("*").alias("document")
    )
    return lookup(
        rows.withColumn("_document_id", service_id(title_id)),
        latest_docs,
        ["_document_id"],
    ).drop("_document_id")


def extract_linked_ids(catalog: DataFrame) -> DataFrame:
    """Return ``row_no``, ``raw_id`` and ``clean_id`` for each listing that links to a title."""
    linked = catalog.select("row_no", link_id("imdb_url").alias("raw_id")).filter(
        "raw_id IS NOT NULL"
    )
    return linked.withColumn("clean_id", service_id("raw_id"))


def refresh_worklist(
    catalog: DataFrame, details: DataFrame, ttl_hours: int = 24, batch_size: int = 100
) -> DataFrame:
    """Return the linked ids whose document is 'missing' or 'stale', batched with the most referenced first.

    Age is measured against the latest fetch, so the result depends only on the input tables.
    """
    stale_cutoff = details.select(
        F.expr(f"max(fetched_at) - INTERVAL {ttl_hours} HOURS")
    ).scalar()
    id_counts = (
        extract_linked_ids(catalog)
        .groupBy(F.col("clean_id").alias("id"))
        .agg(F.count("*").alias("catalog_rows"))
    )
    reason = F.when(F.isnull("document"), "missing").when(
        F.col("document.fetched_at") < stale_cutoff, "stale"
    )
    ids_to_refresh = (
        with_document(id_counts.filter("id IS NOT NULL"), details, F.col("id"))
        .select("id", reason.alias("reason"), "document.fetched_at", "catalog_rows")
        .filter("reason IS NOT NULL")
    )
    ranked = with_position(
        materialize(ids_to_refresh, "due-ids"), [F.desc("catalog_rows"), "id"]
    )
    return ranked.withColumn("batch_no", F.expr(f"(position - 1) div {batch_size} + 1"))


def resolve_series_ids(parents: DataFrame, index: DataFrame) -> DataFrame:
    """Resolve each series' linked id, replacing an episode id with the id of its parent series."""
    linked_ids = (
        extract_linked_ids(parents)
        .selectExpr("row_no", "clean_id AS given_id")
        .filter("given_id IS NOT NULL")
    )
    entries = index.selectExpr(
        "id AS given_id", "type <=> 'tvEpisode' AS is_episode", "parent_id"
    )
    resolution = (
        F.when(F.isnull("is_episode"), "unknown")
        .when(~F.col("is_episode"), "direct")
        .when(F.isnull("parent_id"), "orphan_episode")
        .otherwise("via_episode")
    )
    return lookup(linked_ids, entries, ["given_id"]).select(
        "row_no",
        "given_id",
        resolution.alias("resolution"),
        F.expr("if(is_episode, parent_id, given_id)").alias("series_id"),
    )


def with_search_title(
    rows: DataFrame, translations: DataFrame, settings: EnrichmentSettings
) -> DataFrame:
    """Add ``search_title``, the provided or translated English title, for rows without a ``document``."""
    has_english_title = F.coalesce(is_present("titleEn"), F.lit(False))
    usable_translations = get_usable_translations(translations).select(
        *REQUEST_KEYS, "translation"
    )
    translated = union_all(
        [
            lookup(rows.filter(~has_english_title), usable_translations, REQUEST_KEYS),
            rows.filter(has_english_title),
        ]
    )
    english_title = F.when(has_english_title, F.col("titleEn"))
    if settings.use_translations:
        english_title = english_title.otherwise(F.col("translation"))
    needs_search = F.isnull("document") & (settings.strategy != "imdb_only")
    return translated.select(
        *rows.columns, F.when(needs_search, english_title).alias("search_title")
    )


def lookup_id_column(settings: EnrichmentSettings) -> Column:
    """Return the id column used for lookups, or null for the 'title_only' strategy."""
    return (
        F.lit(None).cast("string")
        if settings.strategy == "title_only"
        else F.col("ImdbId")
    )


def with_matched_record(
    matches: DataFrame, details: DataFrame, settings: EnrichmentSettings
) -> DataFrame:
    """Add a ``found`` struct to each ``query_key`` match from its ``entry``'s document, falling back to the entry."""
    record = F.coalesce(F.col("document").dropFields("fetch_no", "fetched_at"), "entry")
    title_similarity = key_similarity("query_key", title_key("record.primary_title"))
    confidence = search_confidence(
        title_similarity,
        F.col("record.start_year"),
        F.col("record.type"),
        settings.kinds,
    )
    match_struct = F.struct(
        "record.id", "document.fetch_no", "similarity", confidence.alias("confidence")
    )
    with_docs = with_document(matches, details, F.col("entry.id"))
    return with_docs.withColumn("record", record).select(
        *matches.columns, match_struct.alias("found")
    )


def lookup_outcome_columns() -> list[Column]:
    """Build the :func:`lookup_metadata` result columns from the id match ``document`` and title match ``found``."""
    by_id = F.isnotnull("document")
    by_title = F.isnotnull("found")
    fetch_no = F.coalesce("document.fetch_no", "found.fetch_no")
    return [
        F.col("search_title"),
        (by_id | by_title).alias("enrichment_success"),
        F.when(by_id, BY_ID).when(by_title, BY_TITLE).alias("enrichment_method"),
        F.coalesce(F.when(by_id, 1.0), "found.confidence", F.lit(0.0)).alias(
            "enrichment_confidence"
        ),
        F.coalesce("document.id", "found.id").alias("imdb_id"),
        F.when(fetch_no.isNotNull(), "details")
        .when(by_title, "index")
        .alias("record_source"),
        fetch_no.alias("fetch_no"),
        F.col("found.similarity").alias("search_similarity"),
    ]


def _with_title_matches(
    queries: DataFrame, sources: MetadataSources, settings: EnrichmentSettings
) -> DataFrame:
    """Add the best match for each ``search_title`` as a ``found`` struct.

    Rows without a search title and nearly all unmatched documents are excluded from the shuffles.
    """
    queries = materialize(
        queries.withColumn("query_key", title_key("search_title")), "searches"
    )
    matches = find_best_matches(
        queries,
        sources.entries_for(queries, settings.kinds),
        Threshold(settings.threshold),
    )
    matches = materialize(matches, "title-matches")
    matched_ids = matches.select(service_id(F.col("entry.id")).alias("id"))
    details = prefilter_by_bloom(
        sources.details_for(matches, F.col("entry.id")), matched_ids, "id"
    )
    matched_records = with_matched_record(matches, details, settings).select(
        *QUERY, "found"
    )
    has_query_key = F.isnotnull("query_key")
    return union_all(
        [
            lookup(queries.filter(has_query_key), matched_records, QUERY),
            queries.filter(~has_query_key),
        ]
    )


def lookup_metadata(
    rows: DataFrame,
    sources: MetadataSources,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> DataFrame:
    """Find a metadata record for each row with ``content_type``, ``title``, ``titleEn`` and ``ImdbId``.

    Adds ``search_title``, the three ``enrichment_`` columns, the record's ``imdb_id``, its
    ``record_source`` and ``fetch_no``, and the ``search_similarity``. Unmatched rows are retained.
    """
    title_id = lookup_id_column(settings)
    with_docs = with_document(
        rows, sources.details_for(rows, title_id), title_id, _DOCUMENT_KEY
    )
    queries = with_search_title(with_docs, sources.translations_for(rows), settings)
    if settings.strategy == "imdb_only":
        null_match = "CAST(NULL AS struct<id: string, fetch_no: bigint, similarity: double, confidence: double>)"
        results = queries.withColumn("found", F.expr(null_match))
    else:
        results = _with_title_matches(queries, sources, settings)
    return results.select(*rows.columns, *lookup_outcome_columns())


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the document fields into 19 cleaned ``imdb_`` columns, preserving all other columns."""
    flat_cols = {
        **{
            name: F.col(name)
            for name in ("id", "type", "primary_title", "original_title")
        },
        "start_year": F.col("start_year"),
        "end_year": F.col("end_year"),
        "genres": F.array_join("genres", ", "),
        "rating": F.col("rating.aggregate_rating"),
        "votes": F.col("rating.vote_count"),
        **{
            f"cover_{name}": F.col(f"primary_image.{name}")
            for name in ("url", "width", "height")
        },
        "plot": F.col("plot"),
        **{
            name: format_named_list(name, "display_name", "id")
            for name in ("directors", "writers", "stars")
        },
        **{
            name: format_named_list(name, "name", "code")
            for name in ("origin_countries", "spoken_languages")
        },
        "interests": format_named_list("interests", "name", "id"),
    }
    passthrough_cols = [
        name for name in documents.columns if name not in DOCUMENT_FIELDS
    ]
    flattened = documents.select(
        *passthrough_cols,
        *[column.alias(f"imdb_{name}") for name, column in flat_cols.items()],
    )
    string_cols = [
        field.name
        for field in flattened.schema[len(passthrough_cols) :]
        if field.dataType == TEXT
    ]
    cleaned = flattened.withColumns({name: clean_value(name) for name in string_cols})
    return cleaned.withColumns(
        {
            name: clean_title(name)
            for name in ("imdb_primary_title", "imdb_original_title")
        }
    )


def with_records(lookups: DataFrame, sources: MetadataSources) -> DataFrame:
    """Join each lookup to its flattened metadata record. Fields missing from an index entry are null.

    Failed lookups bypass the joins. This allows inner joins, so the few lookups of a daily run
    can be broadcast instead of shuffling all documents. If there are too many lookups to broadcast,
    Bloom filters exclude most unreferenced records from the shuffle.
    """
    lookups = materialize(lookups, "lookups")
    keyed = lookups.selectExpr(
        "struct(* EXCEPT (imdb_id)) AS lookup",
        "record_source",
        "fetch_no",
        "imdb_id AS id",
    )
    detail_lookups = keyed.filter("record_source = 'details'")
    index_lookups = keyed.filter("record_source = 'index'")
    records = [
        lookup(
            detail_lookups,
            prefilter_by_bloom(sources.details, detail_lookups, "fetch_no"),
            ["fetch_no", "id"],
            "inner",
        ),
        lookup(
            index_lookups,
            prefilter_by_bloom(sources.index, index_lookups, "id"),
            ["id"],
            "inner",
        ),
        keyed.filter("record_source IS NULL"),
    ]
    flattened = flatten_documents(
        union_all(records).selectExpr("lookup", *DOCUMENT_FIELDS)
    )
    return flattened.selectExpr("lookup.*", "* EXCEPT (lookup)")
