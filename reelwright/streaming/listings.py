"""Streaming jobs for provider listings that tolerate out-of-order and arbitrarily late data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.listings import import_content_type, is_movie, is_parent
from reelwright.functions.scoring import at_least
from reelwright.operators.conform import conform_movies
from reelwright.operators.enrichment import OUTCOME_COLUMNS
from reelwright.operators.filters import (
    KEPT,
    ImportSources,
    audit_listings,
    kept_listings,
)
from reelwright.operators.keyed import lookup
from reelwright.operators.metadata import MetadataSources, lookup_metadata
from reelwright.operators.step_counts import (
    import_row_counts,
    listing_counts,
    record_steps,
)
from reelwright.operators.title_index import store_sources
from reelwright.runtime.run_log import RunLog
from reelwright.runtime.staging import materialize
from reelwright.settings import EnrichmentSettings, ImportSettings
from reelwright.sinks.versioned import VersionedTable
from reelwright.streaming.jobs import StreamJob, StreamOutput, add_batch
from reelwright.streaming.journal import BatchJournal


def start_movie_import(
    sources: ImportSources,
    output: StreamOutput,
    settings: ImportSettings = ImportSettings(),
) -> StreamJob:
    """Filter and conform movies from a streaming catalog and append them to the ``movies`` table."""
    movies = kept_listings(sources, settings.filters).filter(is_movie())
    conformed = conform_movies(movies, sources.id_corrections, settings.format)
    reader = conformed.sparkSession.read.schema(conformed.schema)
    return StreamJob(
        [output.append(conformed, "movies")],
        lambda: reader.parquet(output.path("movies")),
    )


def start_metered_movie_import(
    sources: ImportSources,
    output: StreamOutput,
    settings: ImportSettings = ImportSettings(),
) -> StreamJob:
    """Like :func:`start_movie_import`, but write to a versioned table and record per-batch step counts in the journal.

    Counts are collected as observed metrics, so no extra pass is needed. Series also go through the filters so that
    the counts match those of a batch import.
    """
    audited = audit_listings(sources, settings.filters).observe(
        "listings", *listing_counts()
    )
    movies = audited.filter((F.col("outcome") == KEPT) & is_movie()).select(
        *sources.provider_catalog.columns
    )
    conformed = conform_movies(movies, sources.id_corrections, settings.format).observe(
        "import_rows", *import_row_counts()
    )
    table = VersionedTable(conformed.sparkSession, output.path("metered_movies"))
    return output.journaled(
        conformed, "metered_movies", partial(add_batch, table), table.read
    )


def get_movie_import_step_counts(journal: BatchJournal) -> DataFrame:
    """Return input, removed and output row counts per step of a metered movie import, summed over all batches."""
    log = RunLog()
    record_steps(log, journal.totals())
    steps = log.to_frame(journal.read().sparkSession)
    return steps.filter(
        "phase = 'transform' AND operation != 'series_formatting'"
    ).drop("phase")


def start_movie_enrichment(
    listings: DataFrame,
    corrections: DataFrame,
    sources: MetadataSources,
    output: StreamOutput,
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> StreamJob:
    """Look up metadata for each movie listing and append the outcome to ``enriched_movies``.

    Sources and corrections are snapshotted and indexed once at job start. Each batch reads only the parts of those
    tables that cover its movies.
    """
    table = VersionedTable(listings.sparkSession, output.path("enriched_movies"))
    indexed_sources = store_sources(sources, settings, output.path("metadata"))
    uid_key = F.lower("uid").alias("folded_uid")
    corrections_table = VersionedTable(
        listings.sparkSession, output.path("corrections"), found_by=["folded_uid"]
    )
    corrections_table.replace(corrections.select("*", uid_key))

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        movies = conform_movies(
            batch, corrections_table.read(matching=batch.select(uid_key))
        ).select(
            "row_no",
            F.col("id").alias("uid"),
            import_content_type(),
            "title",
            "titleEn",
            "ImdbId",
        )
        is_accepted = at_least("enrichment_confidence", settings.threshold).alias(
            "accepted"
        )
        enriched = lookup_metadata(
            materialize(movies, "movies"), indexed_sources, settings
        )
        table.add(
            enriched.select("row_no", "uid", *OUTCOME_COLUMNS, "imdb_id", is_accepted),
            batch_id,
        )

    writer = listings.filter(is_movie()).writeStream.foreachBatch(enrich_batch)
    return StreamJob([output.start(writer, "enriched_movies")], table.read)


def _add_parent_titles(episodes: DataFrame) -> DataFrame:
    """Copy titles from each episode's ``parent``, if any, and set ``status`` by the parent's presence and order."""
    status = "CASE WHEN parent IS NULL THEN 'orphan' WHEN parent.row_no < row_no THEN 'ready' ELSE 'waited' END"
    titles = [
        f"if(parent IS NULL, {name}, parent.{name}) AS {name}"
        for name in ("title", "title_en")
    ]
    return episodes.selectExpr(
        "row_no",
        "series_id",
        f"{status} AS status",
        "parent.row_no AS parent_row_no",
        *titles,
    )


def start_episode_completion(listings: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the ``episodes`` table, backfilling series titles as soon as the parent row arrives.

    Pending episodes are stored in that table and known parents in another. Per-key state would concentrate
    all episodes of a daily series in one task. Each batch reads only the buckets for its series and rewrites
    only the episodes of its new parents.
    """
    spark = listings.sparkSession
    parents = VersionedTable(
        spark, output.path("parents"), ["series_id"], found_by=["series_id"]
    )
    episodes = VersionedTable(
        spark, output.path("episodes"), ["row_no"], found_by=["series_id"]
    )

    def upsert_episodes(batch: DataFrame, batch_id: int) -> None:
        new_parents = (
            batch.filter(is_parent() & F.isnotnull("uid"))
            .groupBy(F.col("uid").alias("series_id"))
            .agg(F.min(F.struct("row_no", "title", "title_en")).alias("parent"))
        )
        if parents.exists(before=batch_id):
            known = parents.read(
                batch_id, new_parents.select("series_id")
            ).withColumnRenamed("parent", "known")
            new_parents = (
                new_parents.join(known, "series_id", "left")
                .filter("known IS NULL OR parent < known")
                .drop("known")
            )
        new_parents = materialize(new_parents, "new-parents")
        parents.add(new_parents, batch_id)

        new_episodes = batch.filter(~is_parent() & F.isnotnull("serial_parent_id"))
        new_episodes = new_episodes.selectExpr(
            "row_no", "serial_parent_id AS series_id", "title", "title_en"
        )
        updates = _add_parent_titles(
            lookup(
                new_episodes,
                parents.read(matching=new_episodes.select("series_id")),
                ["series_id"],
            )
        )
        if episodes.exists(before=batch_id):
            existing_episodes = episodes.read(
                before=batch_id, matching=new_parents.select("series_id")
            )
            updates = updates.union(
                _add_parent_titles(
                    lookup(existing_episodes, new_parents, ["series_id"])
                )
            )
        episodes.add(updates, batch_id)

    projected = listings.select(
        "row_no", "uid", "serial_is_parent", "serial_parent_id", "title", "title_en"
    )
    return StreamJob(
        [output.start(projected.writeStream.foreachBatch(upsert_episodes), "episodes")],
        episodes.read,
    )


def start_current_listings(listings: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the ``current_listings`` table with the latest row and ``deliveries`` count per uid.

    Rows with a null uid are written to ``quarantine``.
    """
    values = F.struct(*[name for name in listings.columns if name != "uid"])
    current = (
        listings.filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(
            F.max_by(values, F.struct("listed_at", "row_no")).alias("latest"),
            F.count("*").alias("deliveries"),
        )
        .select("uid", "latest.*", "deliveries")
    )
    job = output.upsert(current, "current_listings", ["uid"])
    return StreamJob(
        [*job.queries, output.append(listings.filter("uid IS NULL"), "quarantine")],
        job.read,
    )
