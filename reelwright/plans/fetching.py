"""Fetch the data an import needs from remote services, skipping cached requests.

Stored responses act as the cache: a request with a terminal response is not resent until that response is stale,
and requests are deduplicated across subjects. New responses are committed per batch to a job-owned table with
the same schema as the landed responses, so an executor failure or interrupted run repeats at most one batch.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.ids import service_id
from reelwright.functions.text import is_present, trim
from reelwright.learning.lexicon import translate_word_by_word
from reelwright.operators.keyed import last_per_key, lookup, union_all, with_position
from reelwright.operators.metadata import with_document, with_search_title
from reelwright.operators.translations import REQUEST_KEYS, find_untranslated_titles
from reelwright.runtime.staging import materialize, create_small_df
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.settings import EnrichmentSettings
from reelwright.sinks.versioned import VersionedTable
from reelwright.sources.remote import CALL_KEY_COLUMNS, CallPolicy, Client, send_calls
from reelwright.sources.replies import is_json_object, succeeded

# The translation service is rate-limited to 50 requests per minute.
TRANSLATION_POLICY = replace(CallPolicy(), requests_per_second=50 / 60, batch_size=50)

# Takes worklist rows; returns title, content_type, raw_translation and translated_at for each.
Translator = Callable[[DataFrame], DataFrame]


def _call_key() -> Column:
    """Return a call's join key as a struct, so that null content types compare equal."""
    return F.struct(*CALL_KEY_COLUMNS).alias("call")


def _assign_batches(
    df: DataFrame, tiebreakers: list[Column | str], batch_size: int
) -> DataFrame:
    queued = with_position(df, [F.desc("subjects"), *tiebreakers])
    return queued.withColumn("batch_no", F.expr(f"(position - 1) div {batch_size} + 1"))


def _batch_numbers(queued: DataFrame) -> range:
    return range(1, (queued.agg(F.max("batch_no")).first()[0] or 0) + 1)


def _with_call_outcomes(
    calls: DataFrame, responses: DataFrame, since: datetime | None
) -> DataFrame:
    """Add each call's ``outcome``, its ``attempts`` count, and the status and body of its best response.

    Terminal responses received before ``since`` are marked 'stale'.
    """
    is_valid = succeeded() & is_json_object(F.col("body"))
    terminal_outcome = F.when(is_valid, "answered").when(
        F.col("http_status") == 404, "not_found"
    )
    is_stale = F.col("received_at") < F.lit(since and since.isoformat()).cast(
        "timestamp_ntz"
    )
    outcome = (
        F.when(terminal_outcome.isNull(), "failed")
        .when(is_stale, "stale")
        .otherwise(terminal_outcome)
    )
    classified = responses.select(
        _call_key(), "received_at", "http_status", "body", outcome.alias("outcome")
    ).distinct()
    priorities = [
        F.col("outcome") == name for name in ("answered", "not_found", "stale")
    ]
    best_responses = last_per_key(
        classified,
        ["call"],
        F.struct(*priorities, "received_at", "body"),
        count_as="attempts",
    )
    outcomes = (
        calls.select("*", _call_key()).join(best_responses, "call", "left").drop("call")
    )
    return outcomes.fillna({"outcome": "not_asked", "attempts": 0})


class Fetcher:
    """Resolves calls from responses cached at or after ``since``, and sends pending calls if given a client."""

    def __init__(
        self,
        landed_responses: DataFrame,
        path: str,
        client: Client | None,
        policy: CallPolicy,
        since: datetime | None = None,
    ):
        self._landed = landed_responses
        self._client = client
        self._policy = policy
        self._since = since
        self._fetched = VersionedTable(landed_responses.sparkSession, path)

    def replies(self) -> DataFrame:
        """Return the union of the landed responses and those fetched so far."""
        return union_all(
            [self._landed, *([self._fetched.read()] if self._fetched.exists() else [])]
        )

    def _answers(self, calls: DataFrame) -> DataFrame:
        return materialize(
            _with_call_outcomes(calls, self.replies(), self._since), "answers"
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Resolve each distinct request and return it with its ``subjects`` count and ``outcome``."""
        calls = (
            requests.filter("request IS NOT NULL")
            .groupBy(*CALL_KEY_COLUMNS)
            .agg(F.count("*").alias("subjects"))
        )
        outcomes = self._answers(calls)
        if self._client is None:
            return outcomes
        # The queue's files are sorted, so each batch's scan can skip the files of other batches.
        queued = materialize(
            _assign_batches(
                outcomes.filter(is_pending()), CALL_KEY_COLUMNS, self._policy.batch_size
            ),
            "queue",
        )
        for batch_no in _batch_numbers(queued):
            responses = send_calls(
                queued.filter(F.col("batch_no") == batch_no), self._client, self._policy
            )
            # Number responses by epoch microseconds, so they sort in arrival order after all landed responses.
            response_no = F.expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
            )
            self._fetched.add(
                responses.withColumn("response_no", response_no),
                self._fetched.next_version(),
            )
        return self._answers(calls)


def is_pending() -> Column:
    """Return a predicate for calls that must be sent because they have no usable response."""
    return F.col("outcome").isin("failed", "stale", "not_asked")


def build_requests(
    service: str,
    subjects: DataFrame,
    request: Column,
    content_type: Column | None = None,
) -> DataFrame:
    """Build one request to ``service`` per input row."""
    content_type = F.lit(None).cast("string") if content_type is None else content_type
    return subjects.select(F.lit(service), request, content_type).toDF(
        *CALL_KEY_COLUMNS
    )


def build_search_requests(searches: DataFrame) -> DataFrame:
    """Build a search request for each row with a non-blank ``search_title``."""
    searchable = searches.filter(trim("search_title") != "")
    return build_requests(
        "search", searchable, trim("search_title"), F.col("content_type")
    )


def run_fetch(
    subjects: DataFrame,
    landed_responses: DataFrame,
    path: str,
    client: Client | None = None,
    policy: CallPolicy = CallPolicy(),
    translations: DataFrame | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Fetch the subjects' documents by id, their database rows, and search results where the id lookup found nothing.

    Searches use the English title, falling back to the stored translation. ``landed_responses`` holds earlier
    responses; those received before ``since`` are refetched. New responses go to the table at ``path``. Without a
    ``client``, nothing is sent. Returns one row per distinct call with its ``outcome``. Pending calls also have
    a ``batch_no`` and ``send_after_seconds``, the delay the rate limit imposes on them in the next run.
    """
    if translations is None:
        translations = create_small_df(
            subjects.sparkSession, [], TABLE_SCHEMAS["title_translations"]
        )
    subjects = materialize(
        subjects.withColumn("request", service_id("ImdbId")), "subjects"
    )
    fetcher = Fetcher(landed_responses, path, client, policy, since)
    id_requests = build_requests("title", subjects, F.col("request"))
    lookup_outcomes = fetcher.answer(
        id_requests.union(
            build_requests(
                "dataset", subjects.filter(is_present("title")), F.col("title")
            )
        )
    )

    has_id_and_title = (
        F.get_json_object("body", "$.id").isNotNull()
        & F.get_json_object("body", "$.primaryTitle").isNotNull()
    )
    id_matches = lookup_outcomes.filter(
        "service = 'title' AND outcome IN ('answered', 'stale')"
    ).filter(succeeded() & has_id_and_title)
    flagged_subjects = lookup(
        subjects, id_matches.selectExpr("request", "true AS document"), ["request"]
    )
    searches = with_search_title(flagged_subjects, translations, EnrichmentSettings())
    outcomes = lookup_outcomes.union(fetcher.answer(build_search_requests(searches)))

    pending = _assign_batches(
        outcomes.filter(is_pending()), CALL_KEY_COLUMNS, policy.batch_size
    )
    pending = pending.withColumn(
        "send_after_seconds", (F.col("position") - 1) / policy.requests_per_second
    )
    return union_all([outcomes.filter(~is_pending()), pending.drop("position")])


def translation_worklist(
    subjects: DataFrame, details: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return the titles that need a paid translation: those with no metadata match by id and no known English title."""
    unmatched = with_document(subjects, details, F.col("ImdbId")).filter(
        "document IS NULL"
    )
    return find_untranslated_titles(unmatched, translations)


def make_llm_translator(
    client: Client, policy: CallPolicy = TRANSLATION_POLICY
) -> Translator:
    """Return a translator that sends each prompt to the 'translation' service and uses the response body as the result."""

    def translate(worklist: DataFrame) -> DataFrame:
        calls = worklist.selectExpr(
            "'translation' AS service", "prompt AS request", *REQUEST_KEYS
        )
        responses = last_per_key(
            materialize(send_calls(calls, client, policy), "replies"),
            CALL_KEY_COLUMNS,
            "received_at",
        )
        text = F.when(succeeded(), F.col("body")).alias("raw_translation")
        return calls.join(responses, CALL_KEY_COLUMNS).select(
            *REQUEST_KEYS, text, F.col("received_at").alias("translated_at")
        )

    return translate


def update_title_guesses(
    worklist: DataFrame, lexicon: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with word-by-word lexicon guesses for the worklist.

    Guesses do not count as responses: their titles stay on the worklist, and lookups never use them as translations.
    """
    guesses = translate_word_by_word(
        materialize(worklist.select(*REQUEST_KEYS), "worklist"), lexicon
    )
    return VersionedTable(worklist.sparkSession, path).replace(
        guesses.withColumn("source", F.lit("lexicon"))
    )


def run_translation(
    subjects: DataFrame,
    details: DataFrame,
    translations: DataFrame,
    path: str,
    translator: Translator,
    batch_size: int = TRANSLATION_POLICY.batch_size,
) -> DataFrame:
    """Translate the worklist in batches, most frequent titles first, and return the new responses.

    Responses are appended to the table at ``path``, which is initialized from ``translations``. A rerun requests
    only the titles that are still untranslated.
    """
    table = VersionedTable(subjects.sparkSession, path)
    existing = table.read() if table.exists() else table.replace(translations)
    last_reply_no = existing.agg(F.max("reply_no")).first()[0] or 0
    worklist = materialize(
        translation_worklist(subjects, details, existing), "worklist"
    )
    queued = materialize(_assign_batches(worklist, REQUEST_KEYS, batch_size), "queue")
    for batch_no in _batch_numbers(queued):
        batch = queued.filter(F.col("batch_no") == batch_no)
        reply_numbers = batch.select(
            *REQUEST_KEYS, (F.col("position") + last_reply_no).alias("reply_no")
        )
        table.add(
            translator(batch)
            .join(reply_numbers, REQUEST_KEYS)
            .select(*existing.columns),
            table.next_version(),
        )
    return table.read().filter(F.col("reply_no") > last_reply_no)
