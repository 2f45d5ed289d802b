"""Call remote services from the executors under a shared rate limit."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelwright.schemas import INT, TEXT, TIME, struct

CALL_KEY_COLUMNS = ["service", "request", "content_type"]
RESPONSE_SCHEMA = struct(
    service=TEXT,
    request=TEXT,
    content_type=TEXT,
    received_at=TIME,
    http_status=INT,
    elapsed_ms=INT,
    body=TEXT,
)
# Retryable HTTP statuses. Requests that get no response are also retried.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)

# Takes a service name and a request; returns (status, body), or (None, None) if there was no response.
Client = Callable[[str, str], tuple[int | None, str | None]]


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit and retry settings for service calls.

    ``lanes`` tasks run in parallel, each using an equal share of ``requests_per_second``, so they respect
    the overall limit without coordination. Responses are persisted after every ``batch_size`` requests.
    """

    requests_per_second: float = 2.0
    lanes: int = 4
    attempts: int = 3
    backoff_seconds: float = 2.0
    batch_size: int = 100

    def __post_init__(self):
        if (
            min(self.requests_per_second, self.lanes, self.attempts, self.batch_size)
            <= 0
        ):
            raise ValueError(
                "Rate, lanes, attempts and batch size must all be positive"
            )


@dataclass(frozen=True)
class Endpoint:
    """HTTP request template for a service. ``url`` and ``json_body`` may contain a '{request}' placeholder.

    In the body, the placeholder is replaced by a JSON string, including quotes. Requests with a body use POST.
    """

    url: str
    json_body: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def prepare(self, request: str) -> Request:
        """Build the HTTP request."""
        url = self.url.replace("{request}", quote(request, safe=""))
        if self.json_body is None:
            return Request(url, headers=dict(self.headers))
        body = self.json_body.replace("{request}", json.dumps(request))
        return Request(
            url, body.encode(), {"Content-Type": "application/json", **self.headers}
        )


@dataclass(frozen=True)
class HttpClient:
    """A :data:`Client` for HTTP services."""

    endpoints: Mapping[str, Endpoint]
    timeout_seconds: float = 10.0
    opener: Callable = urlopen

    def __call__(self, service: str, request: str) -> tuple[int | None, str | None]:
        try:
            with self.opener(
                self.endpoints[service].prepare(request), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


class _RateLimitedCaller:
    """Applies rate limiting and retries to the calls of a single task."""

    def __init__(self, client: Client, policy: CallPolicy):
        self._client, self._policy = client, policy
        self._gap = policy.lanes / policy.requests_per_second
        # Delay the first call too, since the previous batch may have just finished.
        self._free_at = time.monotonic() + self._gap

    def replies(self, call: dict) -> Iterator[dict]:
        """Yield one response per attempt, stopping after the first non-retryable status."""
        for attempt in range(self._policy.attempts):
            time.sleep(max(self._free_at - time.monotonic(), 0))
            sent_at = time.monotonic()
            status, body = self._client(call["service"], call["request"])
            elapsed_ms = (
                None if status is None else int((time.monotonic() - sent_at) * 1000)
            )
            received_at = datetime.now(UTC).replace(tzinfo=None)
            self._free_at = sent_at + self._gap
            yield {
                **call,
                "received_at": received_at,
                "http_status": status,
                "elapsed_ms": elapsed_ms,
                "body": body,
            }
            if status is not None and status not in TRANSIENT_STATUSES:
                return
            self._free_at = max(
                self._free_at,
                time.monotonic() + self._policy.backoff_seconds * 2**attempt,
            )


def send_calls(
    calls: DataFrame, client: Client, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Return one response per call attempt. Every action resends the calls, so persist the result immediately."""
    arrow_schema = to_arrow_schema(RESPONSE_SCHEMA)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caller = _RateLimitedCaller(client, policy)
        for batch in batches:
            for call in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(caller.replies(call)), arrow_schema
                )

    return (
        calls.select(*CALL_KEY_COLUMNS)
        .repartition(policy.lanes)
        .mapInArrow(send_partition, RESPONSE_SCHEMA)
    )
