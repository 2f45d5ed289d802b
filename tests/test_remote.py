"""Tests for remote service calls, using fake clients with synthetic responses."""

import io
import json
import time
from dataclasses import dataclass
from urllib.error import HTTPError, URLError

import pytest

from reelwright.operators.translations import get_usable_translations
from reelwright.plans import fetching
from reelwright.queries import services, services_sql
from reelwright.runtime.staging import create_small_df
from reelwright.sources.remote import CallPolicy, Endpoint, HttpClient, send_calls
from tests.small_catalog import BASE_DATE
from tests.support import query_rows, table, values

FAST_POLICY = CallPolicy(
    requests_per_second=200, lanes=2, backoff_seconds=0.01, batch_size=3
)
SUBJECTS_SCHEMA = "content_type string, title string, titleEn string, ImdbId string"


@dataclass(frozen=True)
class FakeClient:
    """Client that logs each call to a file, since it runs on the executors. The first call for 'tt2' is throttled."""

    notes: str

    def calls(self) -> list[list]:
        with open(self.notes, encoding="utf-8") as log_file:
            return [json.loads(line) for line in log_file]

    def __call__(self, service: str, request: str) -> tuple[int | None, str | None]:
        with open(self.notes, "a", encoding="utf-8") as log_file:
            log_file.write(json.dumps([time.time(), service, request]) + "\n")
        if request == "tt2" and sum(call[2] == request for call in self.calls()) == 1:
            return 429, None
        if "گم" in request:
            return None, None
        if service == "translation":
            return 200, "Title: Night"
        return (
            (404, None)
            if request == "tt3"
            else (200, '{"id": "tt0", "primaryTitle": "Any"}')
        )


@pytest.fixture
def service(tmp_path) -> FakeClient:
    return FakeClient(f"{tmp_path}/calls.jsonl")


def test_rate_limit_is_enforced_across_partitions(spark, service):
    calls = spark.range(24, numPartitions=8).selectExpr(
        "'search' AS service", "string(id) AS request", "'movie' AS content_type"
    )
    assert (
        len(
            send_calls(
                calls, service, CallPolicy(requests_per_second=10, lanes=3)
            ).collect()
        )
        == 24
    )
    timestamps = sorted(call[0] for call in service.calls())
    assert len(timestamps) == 24
    assert all(
        sum(start <= timestamp < start + 1 for timestamp in timestamps) <= 10 + 3
        for start in timestamps
    )


def test_fetch_sends_only_deduplicated_pending_requests(spark, service, tmp_path):
    subjects = create_small_df(
        spark,
        [
            ("movie", "شب", "Cached", "1"),
            ("movie", "شب", "Throttled", "2"),
            ("series", "گم", " Unknown Id ", "3"),
            ("series", None, "Unknown Id", "x"),
            ("movie", "NAN", None, None),
        ],
        SUBJECTS_SCHEMA,
    )
    cached = {
        "service": "title",
        "request": "tt1",
        "http_status": 200,
        "body": '{"id": "tt1", "primaryTitle": "C"}',
    }
    responses = table(
        spark,
        "service_responses",
        [{**cached, "response_no": 1, "received_at": BASE_DATE}] * 2,
    )

    result_df = fetching.run_fetch(
        subjects, responses, f"{tmp_path}/replies", service, FAST_POLICY
    )
    assert values(
        result_df, "service", "request", "subjects", "attempts", "outcome", "batch_no"
    ) == [
        ("dataset", "شب", 2, 1, "answered", None),
        ("dataset", "گم", 1, 3, "failed", 1),
        ("search", "Unknown Id", 2, 1, "answered", None),
        ("title", "tt1", 1, 1, "answered", None),
        ("title", "tt2", 1, 2, "answered", None),
        ("title", "tt3", 1, 1, "not_found", None),
    ]
    assert len(service.calls()) == 8
    fetching.run_fetch(subjects, responses, f"{tmp_path}/replies", service, FAST_POLICY)
    assert [call[2] for call in service.calls()[8:]] == ["گم"] * 3


def test_pending_calls_are_scheduled_at_rate_limit(spark, awkward_dir):
    calls = services.rate_limited_fetch(spark, awkward_dir).collect()
    assert len({row[:3] for row in calls}) == len(calls)
    queue = sorted(
        (row for row in calls if row.batch_no), key=lambda row: row.send_after_seconds
    )
    assert {row.outcome for row in calls} - {row.outcome for row in queue} <= {
        "answered",
        "not_found",
    }
    assert 0 < len(queue) < len(calls)
    assert all(
        (row.send_after_seconds, row.batch_no) == (n / 2, n // 100 + 1)
        for n, row in enumerate(queue)
    )
    assert [row.subjects for row in queue] == sorted(
        (row.subjects for row in queue), reverse=True
    )


def test_translations_are_stored_and_only_failures_are_retried(
    spark, service, tmp_path
):
    subjects = create_small_df(
        spark,
        [("movie", title, None, None) for title in ("شب", "شب", "گم", "رود")],
        SUBJECTS_SCHEMA,
    )
    cached = {
        "reply_no": 7,
        "title": "رود",
        "content_type": "movie",
        "raw_translation": "River",
        "translated_at": BASE_DATE,
    }
    inputs = (
        subjects,
        table(spark, "title_details", []),
        table(spark, "title_translations", [cached]),
    )
    translator = fetching.make_llm_translator(service, FAST_POLICY)

    first_run_df = fetching.run_translation(
        *inputs, f"{tmp_path}/store", translator, batch_size=1
    )
    assert values(first_run_df, "reply_no", "title", "raw_translation") == [
        (8, "شب", "Title: Night"),
        (9, "گم", None),
    ]
    second_run_df = fetching.run_translation(*inputs, f"{tmp_path}/store", translator)
    assert values(second_run_df, "reply_no", "title") == [(10, "گم")]


def test_fetch_searches_by_translation_and_refreshes_stale_responses(
    spark, service, tmp_path
):
    subjects = create_small_df(
        spark,
        [("movie", None, "Cached", "1"), ("movie", "رود", None, None)],
        SUBJECTS_SCHEMA,
    )
    translation = {
        "title": "رود",
        "content_type": "movie",
        "raw_translation": "Title: River",
        "translated_at": BASE_DATE,
    }
    stale_response = {
        "service": "title",
        "request": "tt1",
        "http_status": 200,
        "body": "{}",
        "received_at": BASE_DATE,
    }
    responses = table(spark, "service_responses", [stale_response])
    translations = table(spark, "title_translations", [translation])
    fetching.run_fetch(
        subjects,
        responses,
        str(tmp_path),
        service,
        FAST_POLICY,
        translations,
        since=BASE_DATE.replace(day=2),
    )
    assert sorted(call[1:] for call in service.calls()) == [
        ["dataset", "رود"],
        ["search", "River"],
        ["title", "tt1"],
    ]


def test_lexicon_guess_preserves_all_words_and_does_not_block_translation(
    spark, service, tmp_path
):
    lexicon = create_small_df(
        spark, [("شب", "night"), ("رود", "river")], "word string, english_word string"
    )
    subjects = create_small_df(
        spark,
        [("movie", title, None, None) for title in ("رود شب X شب", "دور")],
        SUBJECTS_SCHEMA,
    )
    inputs = (
        subjects,
        table(spark, "title_details", []),
        table(spark, "title_translations", []),
    )
    guesses = fetching.update_title_guesses(
        fetching.translation_worklist(*inputs), lexicon, f"{tmp_path}/guesses"
    )
    assert values(guesses, "guess", "words", "known_words", "coverage", "source") == [
        (None, 1, 0, 0.0, "lexicon"),
        ("river night x night", 4, 3, 0.75, "lexicon"),
    ]
    responses = fetching.run_translation(
        *inputs, f"{tmp_path}/store", fetching.make_llm_translator(service, FAST_POLICY)
    )
    assert values(get_usable_translations(responses), "translation") == [
        "Night",
        "Night",
    ]
    empty_worklist = fetching.translation_worklist(*inputs[:2], responses)
    assert fetching.update_title_guesses(
        empty_worklist, lexicon, f"{tmp_path}/guesses"
    ).isEmpty()


def test_each_worklist_title_gets_one_guess(spark, sample_dir):
    guesses = services.lexicon_title_guesses(spark, sample_dir).collect()
    worklist = query_rows(sample_dir, services_sql.TRANSLATION_WORKLIST)
    assert sorted(row[:2] for row in guesses) == sorted(
        (row["title"], row["content_type"]) for row in worklist
    )
    assert all(
        len(row.guess.split()) == row.words if row.known_words else row.guess is None
        for row in guesses
    )
    assert any(row.guess for row in guesses)


def test_http_client_escapes_requests_and_converts_errors_to_responses():
    sent_requests = []

    def fake_opener(request, timeout):
        sent_requests.append((request.full_url, request.data))
        if "gone" in request.full_url:
            raise HTTPError(request.full_url, 404, "Not Found", {}, None)
        if "slow" in request.full_url:
            raise URLError("timed out")
        response = io.BytesIO("«ok»".encode())
        response.status = 200
        return response

    endpoints = {
        "search": Endpoint("https://titles.example/search?q={request}"),
        "dataset": Endpoint("https://db.example/query", '{"title": {request}}'),
    }
    client = HttpClient(endpoints, opener=fake_opener)
    responses = [
        client("search", "a&b/c"),
        client("dataset", 'a"b'),
        client("search", "gone"),
        client("search", "slow"),
    ]
    assert responses == [(200, "«ok»"), (200, "«ok»"), (404, None), (None, None)]
    assert sent_requests[:2] == [
        ("https://titles.example/search?q=a%26b%2Fc", None),
        ("https://db.example/query", b'{"title": "a\\"b"}'),
    ]
