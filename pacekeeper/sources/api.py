"""Live calls to the activity REST API from Spark tasks.

Calls run inside ``mapInArrow`` on executors, one Arrow batch at a time; the
driver never sees a response.  Each task exchanges an account's refresh token
for an access token at most once and sends it in the ``Authorization`` header,
never in a URL, a row or a log line.  Throttled (429) and failed (5xx) calls are
retried with growing waits; 401 and 404 are final.

Network calls inside a lazy plan repeat on every action and every task retry,
so callers land the output once (``write.parquet``) before doing anything else
with it; the round runners in ``pacekeeper.plans.fetch`` do exactly that.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.requests import DETAIL_PATH, LISTING_PATH, SORT_KEY

# (url, headers) -> (status, body text); a transport never raises for HTTP errors.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]
# account_id -> access token, performing the refresh exchange.
TokenProvider = Callable[[str], str]

LISTING_RESPONSE_SCHEMA = ("account_id string, page int, per_page int, status int, "
                           "fetched_at timestamp, body string, attempts int")
DETAIL_RESPONSE_SCHEMA = ("account_id string, activity_id bigint, status int, "
                          "fetched_at timestamp, body string, attempts int")
NETWORK_ERROR = 599  # status recorded when no HTTP response arrived at all


def http_get(url: str, headers: Mapping[str, str], timeout_s: float = 30.0) -> tuple[int, str]:
    """GET with the standard library; HTTP errors come back as (status, body)."""
    req = urllib.request.Request(url, headers=dict(headers), method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, ConnectionError):
        return NETWORK_ERROR, ""


def http_post_json(url: str, payload: Mapping[str, str], timeout_s: float = 30.0) -> tuple[int, str]:
    """POST a JSON object; HTTP errors come back as (status, body)."""
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"),
                                 headers={"content-type": "application/json"}, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, ConnectionError):
        return NETWORK_ERROR, ""


@dataclass(frozen=True)
class RetryPolicy:
    """Bounded retries with exponential waits for throttled and failed calls."""

    max_attempts: int = 5
    base_delay_s: float = 1.0
    max_delay_s: float = 60.0

    @staticmethod
    def retryable(status: int) -> bool:
        return status == 429 or 500 <= status <= 599

    def delay(self, attempt: int) -> float:
        return min(self.max_delay_s, self.base_delay_s * (2 ** attempt))


def call_with_retries(transport: Transport, url: str, headers: Mapping[str, str],
                      policy: RetryPolicy, sleep: Callable[[float], None] = time.sleep) -> tuple[int, str, int]:
    """Call until a final status or the attempt limit: ``(status, body, attempts)``."""
    attempt = 0
    while True:
        status, body = transport(url, headers)
        attempt += 1
        if not policy.retryable(status) or attempt >= policy.max_attempts:
            return status, body, attempt
        sleep(policy.delay(attempt - 1))


@dataclass(frozen=True)
class TokenExchange:
    """OAuth refresh-token grant: trade an account's refresh token for an access token.

    ``credentials(account_id)`` returns ``client_id``, ``client_secret`` and
    ``refresh_token`` from the caller's secret store; it runs on the executor and
    its values are never written anywhere."""

    token_url: str
    credentials: Callable[[str], Mapping[str, str]]
    post: Callable[[str, Mapping[str, str]], tuple[int, str]] = http_post_json

    def __call__(self, account_id: str) -> str:
        c = self.credentials(account_id)
        status, body = self.post(self.token_url, {
            "client_id": c["client_id"], "client_secret": c["client_secret"],
            "refresh_token": c["refresh_token"], "grant_type": "refresh_token"})
        if status == 429 or status >= 500:
            raise ConnectionError(f"token endpoint answered HTTP {status} for {account_id}")
        if status != 200:
            raise PermissionError(f"token exchange failed for {account_id}: HTTP {status}")
        token = json.loads(body).get("access_token")
        if not isinstance(token, str) or not token:
            raise PermissionError(f"token exchange for {account_id} returned no access token")
        return token


class _TaskTokens:
    """Access tokens of one task: each account is exchanged at most once per task.
    A failed exchange is remembered as the status its calls get: 401 for a refused grant,
    which is final, and 503 for any other failure, which later rounds retry."""

    def __init__(self, provider: TokenProvider):
        self._provider = provider
        self._tokens: dict[str, str | int] = {}

    def get(self, account_id: str) -> str | int:
        if account_id not in self._tokens:
            try:
                self._tokens[account_id] = self._provider(account_id)
            except PermissionError:  # a refused grant is an outcome of the account, not a task failure
                self._tokens[account_id] = 401
            except Exception:
                self._tokens[account_id] = 503
        return self._tokens[account_id]


def _authorized_call(tokens: _TaskTokens, transport: Transport, policy: RetryPolicy,
                     account_id: str, url: str, sleep) -> tuple[int, str | None, int]:
    """Call with the account's token; an account without a token gets the status of its
    failed exchange and no body, with no call made (``attempts`` 0)."""
    token = tokens.get(account_id)
    if isinstance(token, int):
        return token, None, 0
    return call_with_retries(transport, url, {"Authorization": f"Bearer {token}"}, policy, sleep)


def _now() -> datetime:
    return datetime.now(timezone.utc)


#: Calls after which a task passes on what it has, so that it never holds a whole batch of documents.
CALLS_PER_BATCH = 100


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CALLS_PER_BATCH):
            yield batch.slice(start, CALLS_PER_BATCH)


def _tasks(requests: DataFrame, partitions: int | None) -> int:
    """How many tasks call the API.  A number given outright keeps adaptive execution
    from merging the small request rows into one task."""
    return partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fetch_listing_round(requests: DataFrame, base_url: str, tokens: TokenProvider, *,
                        transport: Transport = http_get, policy: RetryPolicy = RetryPolicy(),
                        partitions: int | None = None, sort_key: str = SORT_KEY,
                        sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One listing call per request row ``(account_id, page, per_page)``.

    Requests are hash-partitioned by account so each account's calls stay in one
    task (one token exchange, no parallel calls for one account); ``partitions``
    caps how many tasks call the API at once."""
    base = base_url.rstrip("/")
    reqs = requests.select("account_id", F.col("page").cast("int"), F.col("per_page").cast("int"))
    reqs = reqs.repartition(_tasks(reqs, partitions), "account_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokens = _TaskTokens(tokens)
        for batch in _few_at_a_time(batches):
            cols = {k: [] for k in ("account_id", "page", "per_page", "status", "fetched_at", "body", "attempts")}
            for acc, page, per_page in zip(*(batch.column(i).to_pylist() for i in range(3))):
                url = f"{base}{LISTING_PATH}?page={page}&per_page={per_page}&order_by={sort_key}"
                status, body, n = _authorized_call(task_tokens, transport, policy, acc, url, sleep)
                for k, v in zip(cols, (acc, page, per_page, status, _now(), body, n)):
                    cols[k].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=_LISTING_ARROW)

    return reqs.mapInArrow(run, LISTING_RESPONSE_SCHEMA)


def fetch_detail_round(requests: DataFrame, base_url: str, tokens: TokenProvider, *,
                       transport: Transport = http_get, policy: RetryPolicy = RetryPolicy(),
                       partitions: int | None = None, max_concurrent_per_account: int = 2,
                       sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """One detail call per request row ``(account_id, activity_id)``.

    Each account's ids are spread over at most ``max_concurrent_per_account``
    buckets, so no more than that many tasks call the API for one account at a
    time, and a heavy account is still split instead of landing in one task."""
    base = base_url.rstrip("/")
    bucket = F.pmod(F.xxhash64("activity_id"), F.lit(max_concurrent_per_account))
    reqs = requests.select("account_id", F.col("activity_id").cast("bigint"))
    reqs = reqs.repartition(_tasks(reqs, partitions), "account_id", bucket)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_tokens = _TaskTokens(tokens)
        for batch in _few_at_a_time(batches):
            cols = {k: [] for k in ("account_id", "activity_id", "status", "fetched_at", "body", "attempts")}
            for acc, aid in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                url = f"{base}{DETAIL_PATH}{aid}"
                status, body, n = _authorized_call(task_tokens, transport, policy, acc, url, sleep)
                for k, v in zip(cols, (acc, aid, status, _now(), body, n)):
                    cols[k].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=_DETAIL_ARROW)

    return reqs.mapInArrow(run, DETAIL_RESPONSE_SCHEMA)


def refresh_tokens(accounts: DataFrame, tokens: TokenProvider, partitions: int | None = None,
                   skip_states: tuple[str, ...] = ("revoked",)) -> DataFrame:
    """Exchange each account's refresh token once, on the executors, and report the
    outcome per account: ``account_id, token_state, refreshed, error, checked_at``.

    Accounts whose stored ``token_state`` is in ``skip_states`` are not sent to the
    token endpoint (a revoked grant cannot be refreshed).  The access token itself
    is dropped inside the task; only the outcome leaves it."""
    state = F.col("token_state") if "token_state" in accounts.columns else F.lit(None).cast("string")
    reqs = accounts.select("account_id", state.alias("token_state"))
    reqs = reqs.repartition(partitions, "account_id") if partitions else reqs
    skip = set(skip_states)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"account_id": [], "token_state": [], "refreshed": [], "error": [], "checked_at": []}
            for acc, st in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if st in skip:
                    ok, err = False, f"skipped: {st}"
                else:
                    try:
                        ok, err = bool(tokens(acc)), None
                    except Exception as e:  # the outcome is data; one bad account must not fail the task
                        ok, err = False, type(e).__name__
                for k, v in zip(out, (acc, st, ok, err, _now())):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(out, schema=_TOKEN_ARROW)

    return reqs.mapInArrow(run, "account_id string, token_state string, refreshed boolean, error string, "
                                "checked_at timestamp")


_TS = pa.timestamp("us", tz="UTC")
_LISTING_ARROW = pa.schema([("account_id", pa.string()), ("page", pa.int32()), ("per_page", pa.int32()),
                            ("status", pa.int32()), ("fetched_at", _TS), ("body", pa.string()),
                            ("attempts", pa.int32())])
_DETAIL_ARROW = pa.schema([("account_id", pa.string()), ("activity_id", pa.int64()), ("status", pa.int32()),
                           ("fetched_at", _TS), ("body", pa.string()), ("attempts", pa.int32())])
_TOKEN_ARROW = pa.schema([("account_id", pa.string()), ("token_state", pa.string()), ("refreshed", pa.bool_()),
                          ("error", pa.string()), ("checked_at", _TS)])
