"""Persisted metadata and an inverted title index, so that small lookups read only candidate rows.

Intended for jobs that search repeatedly, such as streaming jobs. Titles are tokenized once into n-gram and word
postings, and each search reads only the postings for its query terms.

Each title has dozens of postings. A large search, such as a backfill, would scan all of them and still fetch most of
the entries, so it reads the entries table directly. Postings are built lazily on first use.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import service_id
from reelwright.functions.similarity import MIN_SEARCH_WORD_LENGTH, Threshold
from reelwright.functions.text import words
from reelwright.operators.keyed import lookup, repartition_evenly, union_all
from reelwright.operators.metadata import DOCUMENT_HEAD, MetadataSources
from reelwright.operators.title_search import ENTRY_TITLE, build_searchable_entries
from reelwright.runtime.staging import run_concurrently, materialize
from reelwright.settings import EnrichmentSettings, TitleKinds
from reelwright.sinks.versioned import VersionedTable

# Use postings for up to FEW_QUERIES queries, or one query per _ENTRIES_PER_QUERY entries, whichever is greater.
FEW_QUERIES, _ENTRIES_PER_QUERY = 1000, 100

_NGRAM_WIDTHS = "array(1, 3, 8)"
# The key's longest prefix with one of the n-gram widths. Any string containing the key also contains this n-gram.
_PREFIX_SQL = (
    f"left(key, array_max(filter({_NGRAM_WIDTHS}, width -> width <= length(key))))"
)
_NGRAMS_SQL = f"""explode(array_distinct(flatten(transform(
    {_NGRAM_WIDTHS}, width -> transform(sequence(1, length(key)), start -> substring(key, start, width))))))"""


def _extract_terms(titles: DataFrame, term_type: str, term_sql: str) -> DataFrame:
    """Return a ``term`` hash and a ``title`` hash for each value that ``term_sql`` produces for a title."""
    return titles.selectExpr("*", f"{term_sql} AS text").selectExpr(
        f"xxhash64(content_type, '{term_type}', text) AS term",
        "xxhash64(content_type, key) AS title",
    )


def _with_rarest_words(titles: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per ``word`` in each title's rarest-first prefix. A word overlap match must share at least one."""
    occurrences = titles.select(
        "*", F.explode(words("key", MIN_SEARCH_WORD_LENGTH)).alias("word")
    )
    grouped = lookup(
        occurrences, occurrences.groupBy("word").count(), ["word"]
    ).groupBy(*titles.columns)
    sorted_words = grouped.agg(
        F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias("words")
    )
    exploded = sorted_words.select("*", F.posexplode("words").alias("skipped", "word"))
    return exploded.filter(
        threshold.admits((F.size("words") - F.col("skipped")) / F.size("words"))
    )


@dataclass(frozen=True)
class StoredIndex:
    """A persisted index: ``entries`` keyed by title, their row ``count``, and the ``path`` of the postings table."""

    entries: VersionedTable
    count: int
    threshold: Threshold
    path: str

    @cached_property
    def postings(self) -> VersionedTable:
        """The inverted index from terms to entry titles, built and persisted on first access."""
        titles = repartition_evenly(
            self.entries.read()
            .selectExpr("content_type", "entry_key AS key")
            .distinct()
        )
        terms = [
            _extract_terms(titles, "in entry", _NGRAMS_SQL),
            _extract_terms(titles, "in query", _PREFIX_SQL),
        ]
        postings = VersionedTable(titles.sparkSession, self.path, found_by=["term"])
        postings.replace(
            union_all(
                [
                    *terms,
                    _extract_terms(
                        _with_rarest_words(titles, self.threshold), "word", "word"
                    ),
                ]
            )
        )
        return postings

    def around(self, queries: DataFrame) -> DataFrame:
        """Return candidate entries: a superset of the searchable entries that match any of the ``queries``."""
        titles = (
            queries.filter("query_key != ''")
            .selectExpr("content_type", "query_key AS key")
            .distinct()
        )
        if titles.count() > max(FEW_QUERIES, self.count // _ENTRIES_PER_QUERY):
            return self.entries.read().drop("title")
        query_words = titles.select(
            "*", F.explode(words("key", MIN_SEARCH_WORD_LENGTH)).alias("word")
        )
        terms = [
            _extract_terms(titles, "in entry", _PREFIX_SQL),
            _extract_terms(titles, "in query", _NGRAMS_SQL),
            _extract_terms(query_words, "word", "word"),
        ]
        matched_postings = self.postings.read(matching=union_all(terms).select("term"))
        return self.entries.read(matching=matched_postings.select("title")).drop(
            "title"
        )


def store_index(entries: DataFrame, threshold: Threshold, path: str) -> StoredIndex:
    """Persist searchable entries under ``path`` for searches at or above ``threshold``."""
    entries_table = VersionedTable(
        entries.sparkSession, f"{path}/entries", found_by=["title"]
    )
    count = entries_table.replace(
        entries.withColumn("title", F.xxhash64(*ENTRY_TITLE))
    ).count()
    return StoredIndex(entries_table, count, threshold, f"{path}/postings")


@dataclass(frozen=True)
class StoredSources(MetadataSources):
    """Persisted metadata sources that read only the candidate rows for a lookup's subjects."""

    stored_index: StoredIndex | None
    heads: VersionedTable
    replies: VersionedTable

    def details_for(self, df: DataFrame, title_id: Column) -> DataFrame:
        return self.heads.read(matching=df.select(service_id(title_id).alias("id")))

    def translations_for(self, df: DataFrame) -> DataFrame:
        return self.replies.read(matching=df.select("title"))

    def entries_for(self, queries: DataFrame, type_mapping: TitleKinds) -> DataFrame:
        return materialize(self.stored_index.around(queries), "entries")


def store_sources(
    sources: MetadataSources, settings: EnrichmentSettings, path: str
) -> StoredSources:
    """Persist a snapshot of the sources under ``path`` for lookups with the given settings."""
    spark = sources.index.sparkSession
    documents_table = VersionedTable(spark, f"{path}/documents", found_by=["id"])
    translations_table = VersionedTable(
        spark, f"{path}/translations", found_by=["title"]
    )

    def build_index() -> StoredIndex | None:
        entries = build_searchable_entries(sources.index, settings.kinds)
        return (
            None
            if settings.strategy == "imdb_only"
            else store_index(entries, Threshold(settings.threshold), path)
        )

    stored_index, *_ = run_concurrently(
        spark,
        build_index,
        partial(documents_table.replace, sources.details.select(*DOCUMENT_HEAD)),
        partial(translations_table.replace, sources.translations),
    )
    return StoredSources(
        sources.index,
        sources.details,
        sources.translations,
        stored_index,
        documents_table,
        translations_table,
    )
