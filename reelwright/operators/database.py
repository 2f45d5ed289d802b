"""Clean the content database and match titles against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import link_id, numeric_id, plain_number
from reelwright.functions.text import clean_title, clean_value, fold_persian, trim
from reelwright.operators.containment import containment_join, minimizer_join
from reelwright.operators.grid import grid_join
from reelwright.operators.keyed import (
    flag_possible_matches,
    lookup,
    prefilter_by_bloom,
    union_all,
)
from reelwright.runtime.staging import materialize

BY_DATABASE_TITLE = "database_title"
ACTIVE_STATUS = 1
# Points awarded to a candidate for each of the two search titles it contains.
TITLE_POINTS = 150

_SEARCH_KEYS = ["persian_text", "english_text"]


def filter_active_records(content_db: DataFrame) -> DataFrame:
    """Return the records with an active status."""
    return content_db.filter(F.col("movie_status_id") == ACTIVE_STATUS)


def clean_records(content_db: DataFrame) -> DataFrame:
    """Return the 23 typed ``db_`` columns, converting missing-value placeholders and invalid numbers to null."""

    def clean_text(name: str) -> Column:
        return clean_title(clean_value(name))

    cleaners = {
        "content_id": F.col,
        "imdb_id": numeric_id,
        "tmdb_id": numeric_id,
        "title": clean_text,
        "title_fa": clean_text,
        "title_enfa": clean_text,
        "year": plain_number,
        "release_date": clean_value,
        "cover": clean_value,
        "backdrop": clean_value,
        "plot": clean_text,
        "plot_fa": clean_text,
        "rate": plain_number,
        "vote_count": plain_number,
        "mpaa": clean_value,
        "duration": plain_number,
        "series_years": clean_value,
        "movie_status_id": F.col,
        "movie_type_id": F.col,
        "price": plain_number,
        "access_type": clean_value,
        "created_at": clean_value,
        "updated_at": clean_value,
    }
    records = content_db.withColumnRenamed("release_data", "release_date")
    return records.select(
        [clean(name).alias(f"db_{name}") for name, clean in cleaners.items()]
    )


def search_text(title_col: str) -> Column:
    """Return a title's database search text: lowercased but not trimmed, or null if blank or 'nan'."""
    return F.when(~trim(F.lower(title_col)).isin("", "nan"), F.lower(title_col))


def find_title_candidates(catalog: DataFrame, content_db: DataFrame) -> DataFrame:
    """Join each distinct catalog title to every active record whose title in the same language contains it."""
    texts = catalog.select(
        search_text("title").alias("title"), search_text("title_en").alias("title_en")
    )
    needles = (
        texts.unpivot([], texts.columns, "field", "needle")
        .filter("needle IS NOT NULL")
        .distinct()
    )
    records = (
        filter_active_records(content_db)
        .selectExpr(
            "content_id", "lower(title_fa) AS title", "lower(title) AS title_en"
        )
        .unpivot("content_id", texts.columns, "field", "haystack")
    )
    haystacks = materialize(
        records.select("field", "haystack").distinct(), "stored-titles"
    )
    # Use the minimizer join: unlike an incremental import, a full catalog has about as many titles as the database.
    pairs = minimizer_join(
        materialize(needles, "search-texts"), haystacks, ["field"]
    ).distinct()
    return grid_join(
        records, materialize(pairs, "contained-texts"), ["field", "haystack"]
    ).selectExpr(
        "field", "needle AS search_text", "content_id", "needle = haystack AS is_equal"
    )


def _find_record_hits(searches: DataFrame, content_db: DataFrame) -> DataFrame:
    """For each active record and matching search ``text``, flag which of its three titles contain the text.

    Records are deduplicated on the three titles: ``content_id`` is the group's smallest id and ``copies`` its size.
    """
    needles = (
        searches.select(F.explode(F.array(*_SEARCH_KEYS)).alias("needle"))
        .filter("needle IS NOT NULL")
        .distinct()
    )
    title_cols = ["title_fa", "title", "title_en"]
    haystacks = (
        filter_active_records(content_db)
        .groupBy(*[F.lower(name).alias(name) for name in title_cols])
        .agg(F.min("content_id").alias("content_id"), F.count("*").alias("copies"))
        .withColumn("haystack", F.explode(F.array_distinct(F.array(*title_cols))))
        .selectExpr(
            "content_id",
            "copies",
            "haystack",
            *[f"haystack <=> {name} AS in_{name}" for name in title_cols],
        )
    )
    return (
        containment_join(materialize(needles, "search-texts"), haystacks)
        .groupBy("content_id", "copies", F.col("needle").alias("text"))
        .agg(*[F.max(f"in_{name}").alias(f"in_{name}") for name in title_cols])
    )


def _summarize_candidates(searches: DataFrame, content_db: DataFrame) -> DataFrame:
    """Add candidate aggregates to each search for its Persian text, its English text and both together.

    Searches are never joined directly to records, since a common title would cause a many-to-many row explosion.
    Hits are aggregated per text, and only the few texts within one record are combined. Searches
    whose texts definitely match no record bypass the joins.
    """
    hits = materialize(_find_record_hits(searches, content_db), "database-hits")
    persian_stats = (
        hits.filter("in_title_fa")
        .groupBy(F.col("text").alias("persian_text"))
        .agg(
            F.sum("copies").alias("persian_count"),
            F.min("content_id").alias("first_persian"),
        )
    )
    english_stats = (
        hits.filter("in_title")
        .groupBy(F.col("text").alias("english_text"))
        .agg(
            F.sum("copies").alias("english_count"),
            F.min("content_id").alias("first_english"),
            F.expr("min(content_id) FILTER (WHERE in_title_en)").alias(
                "first_scoring_english"
            ),
        )
    )
    persian_hits = hits.filter("in_title_fa OR in_title").selectExpr(
        "content_id", "copies", "text AS persian_text", "in_title_fa AS persian_finds"
    )
    english_hits = hits.filter("in_title OR in_title_en").selectExpr(
        "content_id",
        "text AS english_text",
        "in_title AS english_finds",
        "in_title_en AS english_scores",
    )
    combined_stats = (
        persian_hits.join(english_hits, "content_id")
        .filter("persian_finds OR english_finds")
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.expr("sum(copies) FILTER (WHERE persian_finds AND english_finds)").alias(
                "shared_count"
            ),
            F.min("content_id").alias("first_scoring_persian"),
            F.expr("min(content_id) FILTER (WHERE english_scores)").alias(
                "first_scoring_both"
            ),
        )
    )
    for key in _SEARCH_KEYS:
        searches = flag_possible_matches(
            searches, hits.select(F.col("text").alias(key)), key, f"_{key}_hits"
        )
    may_match = F.col("_persian_text_hits") | F.col("_english_text_hits")
    summary = lookup(
        lookup(searches.filter(may_match), persian_stats, ["persian_text"]),
        english_stats,
        ["english_text"],
    )
    summary = union_all(
        [lookup(summary, combined_stats, _SEARCH_KEYS), searches.filter(~may_match)]
    )
    return summary.fillna(0, ["persian_count", "english_count", "shared_count"])


def lookup_database(
    subjects: DataFrame, content_db: DataFrame, single_candidate_confidence: float = 0.0
) -> DataFrame:
    """Select the best content database match for each row's Persian ``title`` and English ``titleEn``.

    Candidates are the active records whose ``title_fa`` contains the Persian title or whose ``title`` contains
    the English title. A single candidate is accepted unscored, with ``single_candidate_confidence``. With
    multiple candidates, each earns points for the Persian title in its ``title`` or ``title_fa`` and for the
    English title in its ``title_en``; the highest score above 0 is selected, with ties broken by smallest id.

    Adds ``candidates``, the three ``enrichment_`` columns, ``content_id`` and ``score``.
    """
    search_cols = {
        "persian_text": search_text("title"),
        "english_text": search_text("titleEn"),
    }
    summary = _summarize_candidates(
        materialize(subjects, "database-searches").withColumns(search_cols), content_db
    )

    candidate_count = (
        F.col("persian_count") + F.col("english_count") - F.col("shared_count")
    )
    has_single = candidate_count == 1
    has_multiple = candidate_count > 1
    both_titles_id = F.col("first_scoring_both")
    either_title_id = F.least(
        "first_persian", "first_scoring_persian", "first_scoring_english"
    )
    single_candidate_id = F.coalesce("first_persian", "first_english")
    matched_title_count = (
        F.when(both_titles_id.isNotNull(), 2)
        .when(either_title_id.isNotNull(), 1)
        .otherwise(0)
    )
    confidence = (
        F.when(has_multiple, 1.0)
        .when(has_single, float(single_candidate_confidence))
        .otherwise(0.0)
    )
    return summary.select(
        *subjects.columns,
        candidate_count.alias("candidates"),
        (has_single | has_multiple).alias("enrichment_success"),
        F.when(has_single | has_multiple, BY_DATABASE_TITLE).alias("enrichment_method"),
        confidence.alias("enrichment_confidence"),
        F.when(has_single, single_candidate_id)
        .otherwise(F.coalesce(both_titles_id, either_title_id))
        .alias("content_id"),
        F.when(has_multiple, matched_title_count * TITLE_POINTS).alias("score"),
    )


def with_clean_records(lookups: DataFrame, content_db: DataFrame) -> DataFrame:
    """Join each lookup to its cleaned database record; unmatched lookups get nulls.

    Unmatched lookups bypass the join, so Spark can broadcast a small set of lookups against many records.
    When there are too many to broadcast, a Bloom filter drops most unmatched records before cleaning and shuffling.
    """
    lookups = materialize(lookups, "lookups")
    prefiltered = prefilter_by_bloom(content_db, lookups, "content_id")
    records = clean_records(prefiltered).withColumn(
        "content_id", F.col("db_content_id")
    )
    return union_all(
        [
            lookup(lookups, records, ["content_id"], "inner"),
            lookups.filter("content_id IS NULL"),
        ]
    )


def join_records_by_imdb_id(catalog: DataFrame, content_db: DataFrame) -> DataFrame:
    """Join each listing to the active records whose IMDb id exactly matches the id in its link.

    The join key may be skewed on both sides, for example by a placeholder id or the id of a daily series.
    """
    listing_ids = catalog.select(
        "row_no", "uid", link_id("imdb_url").alias("imdb_id")
    ).filter("imdb_id != ''")
    record_cols = ["imdb_id", "title", "title_fa", "movie_type_id"]
    records = filter_active_records(content_db).select("content_id", *record_cols)
    return grid_join(listing_ids, records, ["imdb_id"]).select(
        "row_no", "content_id", "uid", *record_cols
    )


def match_normalized_titles(listings: DataFrame, content_db: DataFrame) -> DataFrame:
    """For each listing, aggregate the active records with the same normalized Persian title."""
    raw_title_stats = (
        filter_active_records(content_db)
        .groupBy(F.col("title_fa").alias("title"))
        .agg(F.count("*").alias("matches"), F.min("content_id").alias("content_id"))
    )
    normalized_title = fold_persian("title").alias("folded_title")
    normalized_title_stats = (
        raw_title_stats.groupBy(normalized_title)
        .agg(F.sum("matches").alias("matches"), F.min("content_id").alias("content_id"))
        .filter(~F.col("folded_title").isin("", "nan", "null", "none"))
    )
    matched = lookup(
        listings.select("row_no", "title", normalized_title),
        normalized_title_stats,
        ["folded_title"],
        "inner",
    )
    return lookup(
        matched, raw_title_stats.selectExpr("title", "true AS stored_alike"), ["title"]
    ).selectExpr(
        "row_no",
        "folded_title",
        "matches",
        "content_id",
        "stored_alike IS NULL AS needed_folding",
    )
