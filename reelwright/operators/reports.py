"""Metrics for an enrichment run, computed over all lookups, including failures."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import service_id
from reelwright.functions.scoring import HIGH_SCORE, LOW_SCORE, at_least
from reelwright.functions.text import is_present, trim
from reelwright.operators.enrichment import OUTCOME_COLUMNS, passes_quality_filter
from reelwright.operators.keyed import lookup, top_per_key
from reelwright.operators.metadata import (
    BY_ID,
    BY_TITLE,
    MetadataSources,
    lookup_metadata,
    with_document,
)
from reelwright.runtime.staging import create_small_df
from reelwright.settings import STRATEGIES, EnrichmentSettings

CONTENT_TYPES = ("movie", "series", "all")
STAGES = ("looked_up", "kept")
# The quality report warns when the success rate or mean confidence falls below these thresholds.
MIN_SUCCESS_RATE, MIN_MEAN_CONFIDENCE = 0.7, 0.6
# Columns the summary requires from the scored metadata lookups.
SUMMARY_INPUT_COLUMNS = [
    "content_type",
    "id",
    "title",
    "row_count",
    *OUTCOME_COLUMNS,
    "data_quality_score",
]
# Maps each completeness metric to the column whose non-null values it counts.
COMPLETENESS_COLUMNS = {
    "with_id": "imdb_id",
    "with_title": "imdb_primary_title",
    "with_year": "imdb_start_year",
    "with_rating": "imdb_rating",
    "with_cover": "imdb_cover_url",
}
_CALL_SCHEMA = "struct<service: string, request: string, searched_type: string>"


def aggregate_by_content_type(
    df: DataFrame, *agg_exprs: Column, **dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate by content type ('movie', 'series' and an 'all' rollup) and any additional ``dimensions``.

    ``dimensions`` maps grouping columns to the values to report. Every combination gets a row, with null aggregates
    if it has no input rows.
    """
    groups = {**dimensions, "content_type": CONTENT_TYPES}
    expected = create_small_df(
        df.sparkSession,
        product(*groups.values()),
        ", ".join(f"{n} string" for n in groups),
    )
    exploded = df.withColumn(
        "content_type", F.explode(F.array("content_type", F.lit("all")))
    )
    return expected.join(
        exploded.groupBy(*groups).agg(*agg_exprs), list(groups), "left"
    )


def _with_stages(scored: DataFrame, threshold: float) -> DataFrame:
    """Emit a 'looked_up' stage row for every lookup, plus a 'kept' row if it passes the quality filter."""
    stages = F.when(passes_quality_filter(threshold), F.lit(list(STAGES))).otherwise(
        F.lit(list(STAGES[:1]))
    )
    return scored.withColumn("stage", F.explode(stages))


def _method_counts(condition: Column) -> list[Column]:
    method = F.col("enrichment_method")
    return [
        F.count_if(condition & (method == BY_ID)).alias("via_id"),
        F.count_if(condition & (method == BY_TITLE)).alias("via_title"),
    ]


def count_by_method(lookups: DataFrame) -> DataFrame:
    """Count successful lookups per method, in descending order of count."""
    counts = (
        lookups.filter("enrichment_success")
        .groupBy(F.col("enrichment_method").alias("method"))
        .count()
    )
    return counts.withColumnRenamed("count", "records").orderBy(
        F.desc("records"), "method"
    )


def summarize_enrichment(
    scored: DataFrame, threshold: float, quality_col: str = "data_quality_score"
) -> DataFrame:
    """Summarize successes, methods, confidence and quality per content type, before and after the quality filter."""
    success = F.col("enrichment_success")
    summary = aggregate_by_content_type(
        _with_stages(scored, threshold),
        F.count("*").alias("total_records"),
        F.count_if(success).alias("successful"),
        *_method_counts(success),
        F.avg(success.cast("int")).alias("success_rate"),
        (F.sum(F.when(success, F.col("row_count"))) / F.sum("row_count")).alias(
            "row_success_rate"
        ),
        F.avg("enrichment_confidence").alias("avg_confidence"),
        F.avg(quality_col).alias("avg_quality_score"),
        F.count_if(at_least(quality_col, HIGH_SCORE)).alias("high_quality"),
        F.count_if(~at_least(quality_col, LOW_SCORE)).alias("low_quality"),
        stage=STAGES,
    )
    return summary.fillna(
        0, [name for name in summary.columns if not name.startswith("avg_")]
    )


def summarize_delivery(scored: DataFrame, threshold: float) -> DataFrame:
    """Count the subjects looked up per content type and summarize those that passed the quality filter."""
    passes_filter = passes_quality_filter(threshold)
    summary = aggregate_by_content_type(
        scored,
        F.count("*").alias("subjects"),
        F.count_if(passes_filter).alias("enriched_rows"),
        *_method_counts(passes_filter),
        F.avg(F.when(passes_filter, F.col("enrichment_success").cast("int"))).alias(
            "success_rate"
        ),
        F.avg(F.when(passes_filter, F.col("enrichment_confidence"))).alias(
            "avg_confidence"
        ),
    )
    return summary.fillna(0, summary.columns[:-1])


def quality_report(scored: DataFrame, threshold: float) -> DataFrame:
    """Report completeness and confidence before and after the quality filter, flagging low success or confidence.

    The exact median uses little memory because it stores a count per distinct value and confidence has low cardinality.
    """
    success = F.col("enrichment_success")
    confidence = F.col("enrichment_confidence")
    metrics = (
        _with_stages(scored, threshold)
        .groupBy("stage")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(success).alias("successful"),
            F.count_if(~success).alias("failed"),
            F.avg(success.cast("int")).alias("success_rate"),
            *[
                F.count(column).alias(name)
                for name, column in COMPLETENESS_COLUMNS.items()
            ],
            # Average as decimals to avoid accumulating floating-point error over many rows.
            F.avg(confidence.cast("decimal(24, 18)"))
            .cast("double")
            .alias("mean_confidence"),
            F.median(confidence).alias("median_confidence"),
            F.min(confidence).alias("min_confidence"),
            F.max(confidence).alias("max_confidence"),
            F.count_if(at_least(confidence, HIGH_SCORE)).alias("high_confidence"),
            F.count_if(~at_least(confidence, LOW_SCORE)).alias("low_confidence"),
        )
    )
    return metrics.withColumns(
        {
            "warn_success": ~at_least("success_rate", MIN_SUCCESS_RATE),
            "warn_confidence": ~at_least("mean_confidence", MIN_MEAN_CONFIDENCE),
        }
    )


def diagnose_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the id and title failure reasons for each failed metadata lookup."""
    id_failure = (
        F.when(~is_present("ImdbId"), "no_id")
        .when(service_id("ImdbId").isNull(), "malformed")
        .otherwise("unknown")
    )
    title_failure = (
        F.when(trim("search_title") != "", "no_match")
        .when(is_present("title"), "untranslated")
        .otherwise("no_title")
    )
    return lookups.filter("NOT enrichment_success").select(
        "content_type",
        "id",
        "row_count",
        id_failure.alias("id_failure"),
        title_failure.alias("title_failure"),
    )


def summarize_processing_time(subjects: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize metadata call latency from the landed responses, per subject and per imported row.

    A subject's calls are its id lookups and English title searches, including retries.
    Episodes share their series' calls, so the per-row time reflects the savings from looking up each series once.
    """
    call_keys = ["service", "request", "searched_type"]
    call_stats = (
        responses.selectExpr(
            "*", "if(service = 'search', content_type, '') AS searched_type"
        )
        .select("response_no", *call_keys, "elapsed_ms")
        .distinct()
        .groupBy(*call_keys)
        .agg(F.count("*").alias("calls"), F.sum("elapsed_ms").alias("elapsed_ms"))
    )
    requests = F.array(
        F.struct(F.lit("title"), service_id("ImdbId"), F.lit("")).cast(_CALL_SCHEMA),
        F.struct(F.lit("search"), trim("titleEn"), "content_type").cast(_CALL_SCHEMA),
    )
    per_subject = (
        lookup(
            subjects.select("content_type", "id", "row_count", F.inline(requests)),
            call_stats,
            call_keys,
        )
        .groupBy("content_type", "id", "row_count")
        .agg(F.sum("calls").alias("calls"), F.sum("elapsed_ms").alias("elapsed_ms"))
    )
    return aggregate_by_content_type(
        per_subject,
        F.count("*").alias("subjects"),
        F.count("elapsed_ms").alias("timed_subjects"),
        F.sum("calls").alias("calls"),
        F.avg("elapsed_ms").alias("ms_per_subject"),
        F.expr(
            "sum(elapsed_ms) / sum(row_count) FILTER (WHERE elapsed_ms IS NOT NULL)"
        ).alias("ms_per_row"),
    ).fillna(0, ["subjects", "timed_subjects", "calls"])


def compare_strategies(
    subjects: DataFrame,
    sources: MetadataSources,
    percents: Sequence[int] = (60, 70, 80),
    settings: EnrichmentSettings = EnrichmentSettings(),
) -> DataFrame:
    """Report how many subjects each strategy would match and retain at each threshold.

    A single search at the lowest threshold covers all combinations, because a title's best match is the
    same at every threshold it passes.
    """
    search_settings = replace(
        settings, strategy="title_only", threshold=min(percents) / 100
    )
    lookups = with_document(
        lookup_metadata(subjects, sources, search_settings),
        sources.details,
        F.col("ImdbId"),
    )
    outcomes = lookups.groupBy(
        F.isnotnull("document").alias("by_id"),
        "search_similarity",
        "enrichment_confidence",
    )
    variants = (
        outcomes.count()
        .withColumn("strategy", F.explode(F.lit(list(STRATEGIES))))
        .withColumn("threshold_pct", F.explode(F.lit(list(percents))))
    )
    count = F.col("count")
    threshold = F.col("threshold_pct") / 100
    by_id = F.col("by_id") & (F.col("strategy") != "title_only")
    by_title = (
        ~by_id
        & (F.col("strategy") != "imdb_only")
        & (F.col("search_similarity") > threshold)
    )
    confidence = F.when(by_id, 1.0).when(by_title, F.col("enrichment_confidence"))
    matched_count = F.sum(F.when(confidence.isNotNull(), count))
    metrics = variants.groupBy("strategy", "threshold_pct").agg(
        F.sum(count).alias("subjects"),
        matched_count.alias("matched"),
        F.sum(F.when(by_title, count)).alias("via_title"),
        F.sum(F.when(at_least(confidence, threshold), count)).alias("kept"),
        (F.sum(confidence * count) / matched_count).alias("avg_confidence"),
    )
    expected = create_small_df(
        subjects.sparkSession,
        product(STRATEGIES, percents),
        "strategy string, threshold_pct int",
    )
    return expected.join(metrics, expected.columns, "left").fillna(
        0, ["subjects", "matched", "via_title", "kept"]
    )


def estimate_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate score quantiles for successful lookups in a single pass, using mergeable sketches."""
    measures = ["enrichment_confidence", "data_quality_score", "overall_confidence"]
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        scored.filter("enrichment_success")
        .unpivot("content_type", measures, "measure", "score")
        .groupBy("content_type", "measure")
        .agg(F.count("*").alias("records"), quantiles.alias("value"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "content_type",
            "measure",
            "records",
            F.inline(F.arrays_zip("percent", "value")),
        )
        .select("content_type", "measure", "percent", "records", "value")
    )


def sample_for_review(lookups: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Return a deterministic sample stratified by content type and method, selecting the lowest id hashes."""
    stratum = ["content_type", "method"]
    labelled = lookups.withColumn(
        "method", F.coalesce("enrichment_method", F.lit("none"))
    )
    sizes = labelled.groupBy(*stratum).agg(F.count("*").alias("stratum_size"))
    sampled = top_per_key(
        labelled, stratum, [F.sha2("id", 256)], per_stratum
    ).withColumnRenamed("rank", "draw_no")
    return sampled.join(sizes, stratum).select(
        *stratum,
        "draw_no",
        "id",
        "stratum_size",
        "search_title",
        "imdb_id",
        "enrichment_confidence",
    )
