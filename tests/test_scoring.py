"""Retry rules: the replayed-script scorer (Spark expressions) and the service scorer
(Python, injected transport and clock) follow the same table of outcomes."""

import http.client
import io
import json
import random
import socket

import pytest
from pyspark.sql import functions as F

from moderata.operators import scoring as S
from moderata.sources.schemas import REPLY_SCRIPT

# Each case: replies as (code, prediction, ms) and the expected (status, attempts, prediction, error, waits).
CASES = [
    ([(200, 1, 5.0)], ("ok", 1, 1, None, [])),
    ([(0, None, None), (500, None, None), (200, 0, 7.0)], ("ok", 3, 0, None, [1.0, 2.0])),
    ([(200, None, None)], ("ok", 1, None, None, [])),
    ([(401, None, None)] * 3, ("exhausted", 3, None, "http 401", [1.0, 2.0])),
    ([(-1, None, None)], ("error", 1, None, "exception", [])),
    ([], ("exhausted", 3, None, "timeout", [1.0, 2.0])),
    ([(429, None, None), (-1, None, None)], ("error", 2, None, "exception", [1.0])),
    ([(503, None, None), (0, None, None), (502, None, None), (200, 1, 1.0)], ("exhausted", 3, None, "http 502", [1.0, 2.0])),
]


def _frames(spark, cases, blank_last=True):
    msgs = [("s3-source", 0, i, f"text {i}", False) for i in range(len(cases))]
    if blank_last:
        msgs.append(("s3-source", 0, len(cases), "  ", True))
    m = spark.createDataFrame(msgs, "topic string, partition int, offset long, text string, is_blank boolean")
    scripts = spark.createDataFrame([("s3-source", 0, i, [dict(code=c, prediction=p, processing_time_ms=t)
                                                          for c, p, t in r]) for i, (r, _) in enumerate(cases)],
                                    REPLY_SCRIPT)
    return m, scripts


def test_script_scorer_follows_the_retry_table(spark):
    m, scripts = _frames(spark, CASES)
    got = {r.offset: r for r in S.ReplyScriptScorer(scripts).score(m).collect()}
    for i, (_, (status, attempts, pred, error, _)) in enumerate(CASES):
        r = got[i]
        assert (r.status, r.attempts, r.prediction, r.error) == (status, attempts, pred, error)
    blank = got[len(CASES)]
    assert (blank.status, blank.attempts, blank.error) == ("blank", 0, None)


def test_call_with_retry_waits_and_outcomes():
    for replies, (status, attempts, pred, error, waits) in CASES:
        queue = [S.Reply(*r) for r in replies]
        slept = []

        def call(text, q=queue):
            return q.pop(0) if q else S.Reply(S.CODE_TIMEOUT)
        out = S.call_with_retry(call, "x", 3, slept.append)
        assert (out["status"], out["attempts"], out["prediction"], out["error"]) == (status, attempts, pred, error)
        assert slept == waits


def test_unexpected_exception_fails_at_once():
    def boom(text):
        raise ValueError("made-up failure for the test")
    out = S.call_with_retry(boom, "x", 3, lambda s: None)
    assert out["status"] == "error" and out["attempts"] == 1


def test_bearer_prefix():
    assert S.bearer("abc") == "Bearer abc"
    assert S.bearer("Bearer abc") == "Bearer abc"
    assert S.bearer(None) is None


def test_http_scorer_and_script_scorer_agree_on_random_scripts(spark):
    rng = random.Random(7)
    codes = [200, 200, 0, 401, 429, 500, 502, 503, -1]
    cases = [([(rng.choice(codes), rng.choice([0, 1, None]), 1.5) for _ in range(rng.randint(0, 5))], None)
             for _ in range(60)]
    m, scripts = _frames(spark, cases)
    by_key = {i: r for i, (r, _) in enumerate(cases)}

    def factory():
        # One transport per task, replaying the made-up script of each text.
        state = {}

        def call(text):
            i = int(text.split()[1])
            k = state.get(i, 0)
            state[i] = k + 1
            rs = by_key[i]
            return S.Reply(*rs[k]) if k < len(rs) else S.Reply(S.CODE_TIMEOUT)
        return call
    http = S.HttpScorer(transport_factory=factory, sleep=lambda s: None)
    a = {r.offset: (r.status, r.attempts, r.prediction, r.error) for r in http.score(m).collect()}
    b = {r.offset: (r.status, r.attempts, r.prediction, r.error) for r in S.ReplyScriptScorer(scripts).score(m).collect()}
    assert a == b


def test_second_round_uses_replies_four_to_six(spark):
    cases = [([(500, None, None)] * 3 + [(0, None, None), (200, 1, 2.0)], None),
             ([(500, None, None)] * 3, None)]
    m, scripts = _frames(spark, cases, blank_last=False)
    got = {r.offset: r for r in S.ReplyScriptScorer(scripts).score(m, first_reply=4).collect()}
    assert (got[0].status, got[0].attempts, got[0].prediction) == ("ok", 2, 1)
    assert (got[1].status, got[1].attempts, got[1].error) == ("exhausted", 3, "timeout")


@pytest.mark.parametrize("text,hits", [
    ("you IDIOT", 1), ("Idiot, idiot!", 2), ("idiots", 0), ("1idiot", 0), ("_idiot_", 1),
    ("stupid-clown", 2), ("trashé", 0), ("moron\u200bx", 1), ("", 0)])
def test_lexicon_whole_words(spark, text, hits):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(S.lexicon_hits(F.col("text"), S.TEST_LEXICON).alias("h")).first().h == hits


def test_prediction_records_shape(spark):
    df = spark.createDataFrame([("s3-source", 0, 1, "😀" * 201, "ok", None, 3.0)],
                               "topic string, partition int, offset long, text string, status string, "
                               "prediction int, processing_time_ms double")
    r = S.prediction_records(df, batch_id=4).first()
    assert len(r.text) == 200 and r.text_length == 201 and r.prediction_label == "non_toxic" and r.batch_id == 4


def test_model_scorer_plugs_into_retry_contract(spark, sf001):
    from moderata.operators.model import ModelScorer, fit_toxicity_model
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = fit_toxicity_model(docs.join(labels, "doc_id"))
    flagged = spark.createDataFrame([("s3-source", 0, 1, "you are an idiot", False), ("s3-source", 0, 2, " ", True)],
                                    "topic string, partition int, offset long, text string, is_blank boolean")
    got = {r.offset: (r.status, r.attempts) for r in ModelScorer(model).score(flagged).collect()}
    assert got == {1: ("ok", 1), 2: ("blank", 0)}


class _Body(io.BytesIO):
    status = 200


class _Connection:
    """A made-up connection for the test; no request leaves the process. It answers by the text sent."""

    def __init__(self, address, timeout):
        self.address, self.timeout, self.closed, self.seen = address, timeout, 0, []

    def request(self, method, path, body, headers):
        self.seen.append((method, path, json.loads(body), headers.get("Authorization")))

    def getresponse(self):
        text = self.seen[-1][2]["text_raw"]
        failures = {"slow": socket.timeout("made up"), "down": ConnectionRefusedError("made up"),
                    "dropped": http.client.RemoteDisconnected("made up")}
        if text in failures:
            raise failures[text]
        reply = _Body(b"" if text == "boom" else b'{"prediction": 1, "processing_time_ms": 12.5}')
        reply.status = 503 if text == "boom" else 200
        return reply

    def close(self):
        self.closed += 1


def test_http_transport_request_and_errors():
    # The address and token are made up for the test.
    t = S.HttpTransport("http://scorer.example:8000/", token="secret-made-up-token", connect=_Connection)
    assert t("  keep  spaces ") == S.Reply(200, 1, 12.5)
    assert t.connection.seen == [("POST", "/forward", {"text_raw": "  keep  spaces "}, "Bearer secret-made-up-token")]
    assert (t.connection.address, t.connection.timeout) == ("scorer.example:8000", 30.0)
    assert t("boom").code == 503 and t.connection.closed == 0
    assert t("slow").code == S.CODE_TIMEOUT and t("down").code == S.CODE_CONNECTION and t("dropped").code == S.CODE_CONNECTION
    assert t.connection.closed == 3 and t("again").code == 200


def test_service_and_replay_log_every_call(spark):
    m, scripts = _frames(spark, CASES)
    replay = S.ReplyScriptScorer(scripts)

    def factory():
        left = {i: [S.Reply(*r) for r in replies] for i, (replies, _) in enumerate(CASES)}
        return lambda text: left[int(text.split()[1])].pop(0) if left[int(text.split()[1])] else S.Reply(S.CODE_TIMEOUT)
    live = S.HttpScorer(transport_factory=factory, sleep=lambda s: None)
    want = sorted((i, k + 1, str(replies[k][0] if k < len(replies) else 0))
                  for i, (replies, (_, attempts, *_)) in enumerate(CASES) for k in range(attempts))
    for scorer in (replay, live):
        rows = S.call_log(S.classify_with_retry(m, scorer, with_calls=True), "made-up").collect()
        assert sorted((r.offset, r.attempt, r.status) for r in rows) == want
        assert len({r.request_id for r in rows}) == len(rows)
        assert all(r.ts is not None and r.duration_ms >= 0 for r in rows)
        by_message = sorted(rows, key=lambda r: (r.offset, r.attempt))
        assert all(a.ts <= b.ts for a, b in zip(by_message, by_message[1:]) if a.offset == b.offset)


def test_learned_scorer_held_out_accuracy(spark, sf001, tmp_dir):
    from pyspark.ml import PipelineModel

    from moderata.plans import scoring_jobs as SJ
    out = SJ.learned_toxicity_scoring_job(spark, sf001, model_path=f"{tmp_dir}/model")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.count() == docs.count() == out.select("doc_id").distinct().count()
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1) | ~F.col("prediction").isin(0, 1)).count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = out.join(labels, "doc_id").filter(F.col("doc_id") % 5 == 0).collect()
    accuracy = sum(r.prediction == r.toxic for r in held) / len(held)
    toxic = [r for r in held if r.toxic == 1]
    recall = sum(r.prediction == 1 for r in toxic) / len(toxic)
    assert accuracy >= 0.92 and recall >= 0.5
    assert PipelineModel.load(f"{tmp_dir}/model")
