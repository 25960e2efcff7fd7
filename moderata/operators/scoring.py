"""Scoring decoded messages: classifier calls with retries, dead letters, predictions, tallies.

A scorer turns flagged messages (``flag_blank`` output, one row per record) into
outcome columns: ``status`` (ok, blank, exhausted, error), ``attempts``,
``prediction``, ``processing_time_ms`` and ``error``. Blank texts are never sent.
Three scorers share that contract:

* ``ReplyScriptScorer`` replays recorded classifier replies (one script of attempts per
  record) with Spark array expressions, so it runs entirely in the JVM.
* ``HttpScorer`` calls the classifier service from executors inside ``mapInPandas``, several
  calls at once over connections that stay open, backing off 1 s and 2 s between attempts.
* ``LexiconScorer`` is a deterministic word-list scorer built from regular expressions.

The retry rule is the same everywhere: reply code 200 succeeds, -1 (a failure that is
not a transport error) fails at once, anything else (timeout 0, connection -2, any
HTTP error including 4xx) is retried until ``max_attempts`` calls were made.
"""

from __future__ import annotations

import http.client
import json
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderata.functions.text import cut
from moderata.functions.timefn import utc_micros
from moderata.sources.schemas import KEY

OK, BLANK, EXHAUSTED, ERROR = "ok", "blank", "exhausted", "error"
FAILED_STATUSES = (BLANK, EXHAUSTED, ERROR)
CODE_OK, CODE_TIMEOUT, CODE_EXCEPTION, CODE_CONNECTION = 200, 0, -1, -2
MAX_ATTEMPTS = 3
REQUEST_TIMEOUT_S = 30.0

OUTCOME_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("processing_time_ms", T.DoubleType()),
    T.StructField("error", T.StringType()),
]
OUTCOME_COLUMNS = [f.name for f in OUTCOME_FIELDS]
# The calls made for a message, in order: reply code, start in microseconds since the epoch, length.
CALLS = T.StructField("calls", T.ArrayType(T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("started_us", T.LongType()),
    T.StructField("duration_ms", T.LongType())])))


def backoff_seconds(attempt: int) -> float:
    """Wait before ``attempt`` (2 -> 1 s, 3 -> 2 s, ...)."""
    return float(2 ** (attempt - 2)) if attempt >= 2 else 0.0


def error_label(code: int) -> str:
    if code == CODE_TIMEOUT:
        return "timeout"
    if code == CODE_EXCEPTION:
        return "exception"
    if code == CODE_CONNECTION:
        return "connection error"
    return f"http {code}"


def error_label_expr(code: Column) -> Column:
    return (F.when(code == CODE_TIMEOUT, F.lit("timeout"))
             .when(code == CODE_EXCEPTION, F.lit("exception"))
             .when(code == CODE_CONNECTION, F.lit("connection error"))
             .otherwise(F.concat(F.lit("http "), code.cast("string"))))


def prediction_label(prediction: Column) -> Column:
    """'toxic' for prediction 1, otherwise 'non_toxic' (a missing prediction included)."""
    return F.when(prediction == 1, F.lit("toxic")).otherwise(F.lit("non_toxic"))


# ---------------------------------------------------------------- replayed replies

class ReplyScriptScorer:
    """Replays recorded replies: attempt k of a record takes the k-th reply of its script.
    A missing script or reply is a timeout."""

    address = "recorded-replies"

    def __init__(self, scripts: DataFrame):
        self.scripts = scripts.select(*KEY, "replies").dropDuplicates(KEY)

    def _attach(self, df: DataFrame) -> DataFrame:
        return df.join(self.scripts, KEY, "left")

    @staticmethod
    def _codes(first_reply: int, max_attempts: int) -> Column:
        return F.transform(
            F.sequence(F.lit(first_reply), F.lit(first_reply + max_attempts - 1)),
            lambda i: F.coalesce(F.try_element_at(F.coalesce("replies", F.array()), i)["code"],
                                 F.lit(CODE_TIMEOUT)))

    def call_once(self, df: DataFrame) -> DataFrame:
        """One call per row: adds code, prediction and processing_time_ms of the first reply."""
        first = F.try_element_at(F.coalesce("replies", F.array()), F.lit(1))
        code = F.coalesce(first["code"], F.lit(CODE_TIMEOUT))
        return (self._attach(df)
                .withColumn("code", code)
                .withColumn("prediction", F.when(code == CODE_OK, first["prediction"]))
                .withColumn("processing_time_ms", F.when(code == CODE_OK, first["processing_time_ms"]))
                .drop("replies"))

    @staticmethod
    def _calls(first_reply: int) -> Column:
        """The attempts as calls: each starts after the waits before it and lasts as long as its reply says."""
        def call(code: Column, i: Column) -> Column:
            ms = F.try_element_at(F.coalesce("replies", F.array()), i + first_reply)["processing_time_ms"]
            waited = (F.pow(F.lit(2), i) - 1).cast("long") * 1_000_000
            return F.struct(code.alias("code"), (F.unix_micros(F.current_timestamp()) + waited).alias("started_us"),
                            F.coalesce(F.round(ms), F.lit(0)).cast("long").alias("duration_ms"))
        return F.transform(F.slice("_codes", 1, F.col("attempts")), call)

    def score(self, flagged: DataFrame, max_attempts: int = MAX_ATTEMPTS,
              first_reply: int = 1, with_calls: bool = False) -> DataFrame:
        codes = self._codes(first_reply, max_attempts)
        d = self._attach(flagged).withColumn("_codes", codes)
        term = F.array_position(F.transform("_codes", lambda c: (c == CODE_OK) | (c == CODE_EXCEPTION)), True)
        attempts = F.when(term > 0, term).otherwise(F.lit(max_attempts)).cast("int")
        d = d.withColumn("_attempts", attempts)
        last_code = F.element_at("_codes", F.col("_attempts").cast("int"))
        reply = F.try_element_at(F.coalesce("replies", F.array()),
                                 F.col("_attempts") + F.lit(first_reply - 1))
        status = (F.when(F.col("is_blank"), F.lit(BLANK))
                   .when(term == 0, F.lit(EXHAUSTED))
                   .when(last_code == CODE_OK, F.lit(OK))
                   .otherwise(F.lit(ERROR)))
        d = d.withColumn("status", status)
        ok = F.col("status") == OK
        d = d.withColumn("attempts", F.when(F.col("is_blank"), F.lit(0)).otherwise(F.col("_attempts")))
        if with_calls:
            d = d.withColumn("calls", self._calls(first_reply))
        return (d.withColumn("prediction", F.when(ok, reply["prediction"]))
                 .withColumn("processing_time_ms", F.when(ok, reply["processing_time_ms"]))
                 .withColumn("error", F.when(F.col("status").isin(OK, BLANK), F.lit(None).cast("string"))
                                       .otherwise(error_label_expr(last_code)))
                 .drop("replies", "_codes", "_attempts"))


# ---------------------------------------------------------------- live service

@dataclass
class Reply:
    code: int
    prediction: int | None = None
    processing_time_ms: float | None = None


def bearer(token: str | None) -> str | None:
    """Authorization header value; the 'Bearer ' prefix is added when missing."""
    if not token:
        return None
    return token if token.lower().startswith("bearer ") else f"Bearer {token}"


class HttpTransport:
    """POSTs ``{"text_raw": text}`` to the classifier and reads prediction and time. The connection
    stays open from one call to the next; after a failure the next call opens a new one."""

    def __init__(self, base_url: str, token: str | None = None, timeout_s: float = REQUEST_TIMEOUT_S,
                 path: str = "/forward", connect: Callable[..., http.client.HTTPConnection] | None = None):
        url = urlsplit(base_url)
        if connect is None:
            connect = http.client.HTTPSConnection if url.scheme == "https" else http.client.HTTPConnection
        self.connection = connect(url.netloc, timeout=timeout_s)
        self.path = url.path.rstrip("/") + path
        self.headers = {"Content-Type": "application/json"}
        auth = bearer(token)
        if auth:
            self.headers["Authorization"] = auth

    def __call__(self, text: str) -> Reply:
        body = json.dumps({"text_raw": text}, ensure_ascii=False).encode("utf-8")
        try:
            self.connection.request("POST", self.path, body, self.headers)
            response = self.connection.getresponse()
            raw = response.read()
        except TimeoutError:
            self.connection.close()
            return Reply(CODE_TIMEOUT)
        except (OSError, http.client.HTTPException):  # refused, or dropped by the server
            self.connection.close()
            return Reply(CODE_CONNECTION)
        if not 200 <= response.status < 300:
            return Reply(response.status)
        payload = json.loads(raw) if raw else {}
        return Reply(CODE_OK, payload.get("prediction"), payload.get("processing_time_ms"))


def call_with_retry(call: Callable[[str], Reply], text: str, max_attempts: int = MAX_ATTEMPTS,
                    sleep: Callable[[float], None] = time.sleep) -> dict:
    """Outcome of scoring one non-blank text with retries and exponential backoff, and its calls."""
    calls: list[dict] = []

    def outcome(status: str, reply: Reply) -> dict:
        return {"status": status, "attempts": len(calls), "prediction": reply.prediction if status == OK else None,
                "processing_time_ms": reply.processing_time_ms if status == OK else None,
                "error": None if status == OK else error_label(reply.code), "code": reply.code, "calls": calls}
    reply = Reply(CODE_TIMEOUT)
    for attempt in range(1, max_attempts + 1):
        if attempt > 1:
            sleep(backoff_seconds(attempt))
        started, clock = time.time_ns() // 1000, time.monotonic()
        try:
            reply = call(text)
        except Exception:
            reply = Reply(CODE_EXCEPTION)
        calls.append({"code": reply.code, "started_us": started, "duration_ms": round(1000 * (time.monotonic() - clock))})
        if reply.code == CODE_OK:
            return outcome(OK, reply)
        if reply.code == CODE_EXCEPTION:
            return outcome(ERROR, reply)
    return outcome(EXHAUSTED, reply)


class HttpScorer:
    """Scores on executors through the classifier service, ``calls_at_once`` messages at a time in
    each task, every one over a connection of its own.

    ``transport_factory`` builds such a connection's client (default: ``HttpTransport``);
    ``sleep`` is the backoff clock. Both can be replaced in tests. Select only the
    columns you need before scoring: nothing is pruned or pushed through Python.
    """

    def __init__(self, base_url: str | None = None, token: str | None = None,
                 timeout_s: float = REQUEST_TIMEOUT_S,
                 transport_factory: Callable[[], Callable[[str], Reply]] | None = None,
                 sleep: Callable[[float], None] = time.sleep, partitions: int | None = None,
                 calls_at_once: int = 4):
        if transport_factory is None:
            if base_url is None:
                raise ValueError("base_url or transport_factory is required")

            def transport_factory() -> HttpTransport:
                return HttpTransport(base_url, token, timeout_s)
        self.transport_factory = transport_factory
        self.sleep = sleep
        self.partitions = partitions
        self.calls_at_once = calls_at_once
        self.address = base_url or "custom transport"

    def _run(self, df: DataFrame, max_attempts: int, more: Sequence[T.StructField] = ()) -> DataFrame:
        factory, sleep, at_once = self.transport_factory, self.sleep, self.calls_at_once
        fields = [*OUTCOME_FIELDS, *more]
        schema = T.StructType([f for f in df.schema.fields if f.name not in {x.name for x in fields}] + fields)
        has_blank = "is_blank" in df.columns

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(at_once) as pool:
                yield from score_batches(batches, pool)

        def score_batches(batches: Iterator[pd.DataFrame], pool: ThreadPoolExecutor) -> Iterator[pd.DataFrame]:
            own = threading.local()

            def outcome(text: str, blank: bool) -> dict:
                if blank:
                    return {"status": BLANK, "attempts": 0, "calls": []}
                if not hasattr(own, "call"):
                    own.call = factory()
                return call_with_retry(own.call, text, max_attempts, sleep)
            for pdf in batches:
                blanks = pdf["is_blank"] if has_blank else [False] * len(pdf)
                rows = list(pool.map(outcome, pdf["text"], blanks))
                out = pdf.drop(columns=[f.name for f in fields if f.name in pdf.columns]).reset_index(drop=True)
                for f in fields:
                    values = [r.get(f.name) for r in rows]
                    if isinstance(f.dataType, (T.StringType, T.ArrayType)):
                        out[f.name] = pd.Series(values, dtype=object)
                    else:
                        # Nullable numbers travel as float64; missing values become nulls.
                        out[f.name] = pd.Series([float("nan") if v is None else v for v in values], dtype="float64")
                yield out[[f.name for f in schema.fields]]

        src = df.repartition(self.partitions) if self.partitions else df
        return src.mapInPandas(run, schema)

    def score(self, flagged: DataFrame, max_attempts: int = MAX_ATTEMPTS, first_reply: int = 1,
              with_calls: bool = False) -> DataFrame:
        return self._run(flagged, max_attempts, [CALLS] if with_calls else [])

    def call_once(self, df: DataFrame) -> DataFrame:
        out = self._run(df.withColumn("is_blank", F.lit(False)), 1, [T.StructField("code", T.IntegerType())])
        return out.drop("status", "attempts", "error", "is_blank")


# ---------------------------------------------------------------- word list

# Test lexicon of the local stand-in scorer: words that occur only in toxic labelled texts.
TEST_LEXICON = ("trash", "pathetic", "idiot", "disgusting", "worthless",
                "stupid", "clown", "scum", "loser", "moron")


def lexicon_pattern(words: Sequence[str]) -> str:
    """Whole-word, case-insensitive match of any word: not preceded or followed by a letter
    or a decimal digit."""
    alt = "|".join(re.escape(w) for w in words)
    return rf"(?iu)(?<![\p{{L}}\p{{Nd}}])(?:{alt})(?![\p{{L}}\p{{Nd}}])"


def lexicon_hits(text: Column, words: Sequence[str]) -> Column:
    return F.regexp_count(text, F.lit(lexicon_pattern(words))).cast("int")


class LexiconScorer:
    """Deterministic stand-in for the remote model: prediction 1 when any word hits."""

    def __init__(self, words: Sequence[str] = TEST_LEXICON):
        self.words = tuple(words)

    def hits(self, df: DataFrame) -> DataFrame:
        h = lexicon_hits(F.col("text"), self.words)
        return (df.withColumn("hits", h)
                  .withColumn("prediction", (F.col("hits") > 0).cast("int")))

    def score(self, flagged: DataFrame, max_attempts: int = MAX_ATTEMPTS, first_reply: int = 1) -> DataFrame:
        d = self.hits(flagged)
        blank = F.col("is_blank")
        return (d.withColumn("status", F.when(blank, F.lit(BLANK)).otherwise(F.lit(OK)))
                 .withColumn("attempts", F.when(blank, F.lit(0)).otherwise(F.lit(1)))
                 .withColumn("prediction", F.when(~blank, F.col("prediction")))
                 .withColumn("processing_time_ms", F.lit(None).cast("double"))
                 .withColumn("error", F.lit(None).cast("string"))
                 .drop("hits"))

    def call_once(self, df: DataFrame) -> DataFrame:
        return (self.hits(df).withColumn("code", F.lit(CODE_OK))
                .withColumn("processing_time_ms", F.lit(None).cast("double")).drop("hits"))


# ---------------------------------------------------------------- shaping results

def classify_with_retry(flagged: DataFrame, scorer, max_attempts: int = MAX_ATTEMPTS,
                        first_reply: int = 1, with_calls: bool = False) -> DataFrame:
    """Outcome columns for every flagged message; row errors become columns, never task failures.
    ``with_calls`` adds the calls made to a classifier service (see ``call_log``)."""
    more = {"with_calls": True} if with_calls else {}
    return scorer.score(flagged, max_attempts=max_attempts, first_reply=first_reply, **more)


def call_log(scored: DataFrame, instance: str, handler: str = "/forward") -> DataFrame:
    """One row per call made while scoring, in the access log's form, with the message's key and the
    attempt. Write it once and read it back: ``request_id`` numbers the rows of one run."""
    return scored.select(*KEY, F.posexplode("calls").alias("_n", "_c")).select(
        F.monotonically_increasing_id().alias("request_id"), F.timestamp_micros("_c.started_us").alias("ts"),
        F.lit(instance).alias("instance"), F.lit(handler).alias("handler"), F.lit("POST").alias("method"),
        F.col("_c.code").cast("string").alias("status"), F.col("_c.duration_ms").alias("duration_ms"),
        *KEY, (F.col("_n") + 1).cast("int").alias("attempt"))


def classify(messages: DataFrame, scorer) -> DataFrame:
    """One call per non-blank message: code, prediction and processing_time_ms."""
    return scorer.call_once(messages)


def prediction_records(scored: DataFrame, batch_id: Column | int | None = None,
                       scored_at: Column | None = None) -> DataFrame:
    """Stored prediction rows of the ok outcomes: text cut to 200 code points, full length,
    label, scoring time (UTC) and batch id."""
    if batch_id is None:
        bid = F.col("batch_id") if "batch_id" in scored.columns else F.lit(None)
    else:
        bid = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return (scored.filter(F.col("status") == OK)
            .withColumn("text_length", F.length("text").cast("int"))
            .withColumn("text", cut("text", 200))
            .withColumn("prediction_label", prediction_label(F.col("prediction")))
            .withColumn("timestamp", scored_at if scored_at is not None else F.current_timestamp())
            .withColumn("batch_id", bid.cast("long")))


def failed_messages(scored: DataFrame) -> DataFrame:
    """Dead letters: blank, exhausted and errored messages with a 100-character preview."""
    return (scored.filter(F.col("status") != OK)
            .select(*KEY, "status", "attempts", "error", cut("text", 100).alias("preview")))


def batch_outcomes(scored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch: messages, successful (ok) and failed (blank, exhausted, error)."""
    return (scored.groupBy(F.col(batch_col).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == OK).alias("successful"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed")))


def batch_by_time(ts: Column, origin: str, width_s: int = 10) -> Column:
    """Stand-in micro-batch number: whole ``width_s`` periods since ``origin``, a UTC wall-clock
    time such as '2025-06-02 00:00:00'."""
    micros = F.unix_micros(ts) - F.lit(utc_micros(origin))
    return F.floor(micros / F.lit(width_s * 1_000_000)).cast("long")
