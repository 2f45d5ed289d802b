"""Jobs that refresh a cached copy of a remote source and then use it to enrich an import."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import service_id
from reelwright.functions.similarity import Threshold
from reelwright.functions.text import title_key, trim
from reelwright.operators import merges, metadata
from reelwright.operators.conform import build_lookup_subjects
from reelwright.operators.enrichment import with_metadata_scores
from reelwright.operators.keyed import lookup, union_all
from reelwright.plans.enrichment import (
    EnrichmentRun,
    write_metadata_enrichment,
    run_database_enrichment,
)
from reelwright.plans.fetching import (
    Fetcher,
    is_pending,
    build_requests,
    build_search_requests,
)
from reelwright.plans.intake import run_dataset_reply_intake
from reelwright.runtime.run_log import logged_run
from reelwright.runtime.staging import materialize, save_and_reload
from reelwright.schemas import DOCUMENT_FIELDS
from reelwright.settings import EnrichmentSettings
from reelwright.sinks.versioned import VersionedTable
from reelwright.sources.remote import CallPolicy, Client
from reelwright.sources.replies import parse_title_responses, get_latest_search_matches

_SEARCH_KEYS = ["content_type", "request"]


class _DocumentRefresh:
    """Tracks document updates across successive batches of id requests within a run."""

    def __init__(self, stored_df: DataFrame, fetcher: Fetcher, deadline: datetime):
        self._stored, self._fetcher = stored_df, fetcher
        self._is_fresh = F.col("fetched_at") >= F.lit(deadline.isoformat()).cast(
            "timestamp_ntz"
        )
        self.calls: list[DataFrame] = []

    def newer_with(self, df: DataFrame, title_id: Column) -> DataFrame:
        """Request ids with no fresh document or earlier request, and return all newer documents fetched so far."""
        skip_dfs = [
            self._stored.filter(self._is_fresh).select("id"),
            *(c.selectExpr("request AS id") for c in self.calls),
        ]
        to_fetch_df = lookup(
            df.select(service_id(title_id).alias("id")),
            union_all(skip_dfs),
            ["id"],
            "left_anti",
        )
        self.calls.append(
            self._fetcher.answer(build_requests("title", to_fetch_df, F.col("id")))
        )
        requested_ids_df = union_all(self.calls).selectExpr("request AS id")
        responses_df = lookup(
            parse_title_responses(self._fetcher.replies()),
            requested_ids_df,
            ["id"],
            "left_semi",
        )
        return merges.newer_documents(self._stored, responses_df)

    def source(self) -> Column:
        """Return an expression for a merged document's source: 'fetched', 'refreshed', 'cached' or 'stale'."""
        from_action = F.when(F.col("action") == "inserted", "fetched").when(
            F.col("action") == "updated", "refreshed"
        )
        return from_action.when(self._is_fresh, "cached").otherwise("stale")


def _with_flat_records(
    lookups_df: DataFrame, documents_df: DataFrame, source: Column
) -> DataFrame:
    """Add the flattened stored document to each lookup, falling back to its search ``hit``."""
    document_struct = F.struct(*DOCUMENT_FIELDS).alias("whole")
    stored_df = documents_df.select(
        F.col("id").alias("imdb_id"), source.alias("source"), document_struct
    )
    joined_df = lookup(lookups_df, stored_df, ["imdb_id"]).withColumn(
        "record", F.coalesce("whole", "hit")
    )
    lookup_struct = F.struct(
        *[
            name
            for name in lookups_df.columns
            if name not in ("imdb_id", "record_source", "hit")
        ],
        F.expr(
            "if(enrichment_success, coalesce(source, 'hit'), NULL) AS record_source"
        ),
        F.col("record.id").alias("record_id"),
        F.col("record.primary_title").alias("record_title"),
    )
    flattened_df = metadata.flatten_documents(
        joined_df.select(lookup_struct.alias("lookup"), "record.*")
    )
    return flattened_df.selectExpr("lookup.*", "* EXCEPT (lookup)")


def run_fetch_and_enrich(
    imported_df: DataFrame,
    details_df: DataFrame,
    translations_df: DataFrame,
    landed_responses_df: DataFrame,
    output_dir: str,
    client: Client | None = None,
    policy: CallPolicy = CallPolicy(),
    settings: EnrichmentSettings = EnrichmentSettings(),
    cache_ttl: timedelta = timedelta(hours=24),
) -> EnrichmentRun:
    """Enrich ``imported_df`` from the metadata service, requesting only missing or stale data.

    Documents are requested by id, falling back to a search by English or translated title. The documents of the best
    search matches are then requested too. Responses come from ``landed_responses_df`` and, if given, the ``client``.
    Without a client, staleness is measured against the latest fetch in ``details_df``, so results depend only on the
    tables.

    The ``documents`` table (seeded from ``details_df``) and the ``replies`` table persist in ``output_dir``. Each run
    writes the metadata enrichment outputs and its ``requests`` with their outcomes; the next run retries pending ones.
    """
    spark = imported_df.sparkSession
    table = VersionedTable(spark, f"{output_dir}/documents", ["id"])
    latest_fetch = None if client else details_df.agg(F.max("fetched_at")).first()[0]
    freshness_cutoff = (
        latest_fetch or datetime.now(UTC).replace(tzinfo=None)
    ) - cache_ttl
    fetcher = Fetcher(
        landed_responses_df, f"{output_dir}/replies", client, policy, freshness_cutoff
    )
    with logged_run(spark, output_dir) as log:
        with log.phase("fetch"):
            subjects_df = materialize(build_lookup_subjects(imported_df), "subjects")
            stored_df = (
                table.read()
                if table.exists()
                else table.replace(merges.initial_document_store(details_df))
            )
            refresh = _DocumentRefresh(stored_df, fetcher, freshness_cutoff)
            id_col = metadata.lookup_id_column(settings)
            documents_df = merges.with_newer_documents(
                stored_df, refresh.newer_with(subjects_df, id_col)
            )
            id_lookups_df = metadata.with_document(subjects_df, documents_df, id_col)
            searches_df = metadata.with_search_title(
                id_lookups_df, translations_df, settings
            )
            searches_df = materialize(
                searches_df.withColumn("request", trim("search_title")), "searches"
            )

            search_requests_df = fetcher.answer(build_search_requests(searches_df))
            best_hits_df = get_latest_search_matches(
                fetcher.replies(), Threshold(settings.threshold), settings.kinds
            )
            best_hits_df = materialize(
                best_hits_df.join(search_requests_df, _SEARCH_KEYS, "left_semi"),
                "winners",
            )
            updates_df = refresh.newer_with(best_hits_df, F.col("hit.id"))
            table.merge(updates_df)
            documents_df = merges.with_newer_documents(stored_df, updates_df)

            requests_df = save_and_reload(
                union_all([*refresh.calls, search_requests_df]).drop("body"),
                log.path("requests"),
            )
            request_count, pending_count = requests_df.agg(
                F.count("*"), F.count_if(is_pending())
            ).first()
            log.record(
                "extract", "requests", request_count - pending_count, request_count
            )
            if pending_count:
                log.warn(
                    f"{pending_count} requests have no fresh answer and stay open; see {log.path('requests')}"
                )
        with log.phase("lookup"):
            entry = F.struct(
                "hit.id", "hit.primary_title", "hit.type", "hit.start_year"
            )
            matches_df = best_hits_df.withColumns(
                {"query_key": title_key("request"), "entry": entry}
            )
            records_df = metadata.with_matched_record(
                matches_df, documents_df, settings
            ).select(*_SEARCH_KEYS, "hit", "found")
            lookups_df = lookup(searches_df, records_df, _SEARCH_KEYS).select(
                *subjects_df.columns, *metadata.lookup_outcome_columns(), "hit"
            )
            scored_df = with_metadata_scores(
                _with_flat_records(lookups_df, documents_df, refresh.source()), settings
            )
            scored_df = materialize(scored_df, "scored")
        return write_metadata_enrichment(scored_df, log, settings)


def run_database_sync(
    imported_df: DataFrame,
    content_db: DataFrame,
    responses_df: DataFrame,
    output_dir: str,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> tuple[DataFrame, EnrichmentRun]:
    """Upsert records from 'dataset' responses into a copy of the content database and enrich ``imported_df`` from it.

    ``output_dir`` holds the persistent ``content_db`` table, the ``intake`` output with its report of invalid responses
    and rows, and the ``enrichment`` output. Returns the updated copy and the enrichment run.
    """
    table = VersionedTable(
        imported_df.sparkSession, f"{output_dir}/content_db", ["content_id"]
    )
    stored_df = (
        table.read()
        if table.exists()
        else table.replace(content_db.withColumn("origin", F.lit("stored")))
    )
    timestamps_df = (
        responses_df.filter("service = 'dataset'")
        .select("response_no", "received_at")
        .distinct()
    )
    fetched_df = lookup(
        run_dataset_reply_intake(responses_df, f"{output_dir}/intake"),
        timestamps_df,
        ["response_no"],
    )
    merged_df = table.merge(merges.changed_content_records(stored_df, fetched_df))
    return merged_df, run_database_enrichment(
        imported_df, merged_df, f"{output_dir}/enrichment", settings
    )
