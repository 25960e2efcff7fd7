"""Scoring reports over the landed log against plain-Python readings of the rules."""

import re

import duckdb
import pytest

from moderata.operators.scoring import TEST_LEXICON
from moderata.plans import scoring_jobs as SJ
from tests.test_decode_and_retry_brute_force import WS, python_retry, python_text

ORIGIN_US = 1748822400 * 1_000_000  # 2025-06-02 00:00 UTC


def _records(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT DISTINCT ON (topic, \"partition\", \"offset\") topic, \"partition\", \"offset\", "
                       f"epoch_us(\"timestamp\"), value FROM '{root}/message_log.parquet' "
                       f"WHERE topic IN ('s3-source', 'internet-sources')").fetchall()
    scripts = {(t, p, o): r for t, p, o, r in con.execute(
        f"SELECT topic, \"partition\", \"offset\", replies FROM '{root}/reply_scripts.parquet'").fetchall()}
    return [((t, p, o), us, python_text(v), scripts.get((t, p, o))) for t, p, o, us, v in rows]


def _retry_from(replies, start):
    return python_retry((replies or [])[start - 1:], False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scoring_reports(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    recs = _records(root)
    decoded = [(k, us, x, r) for k, us, x, r in recs if x is not None]
    outcome = {k: python_retry(r, x.strip(WS) == "") for k, us, x, r in decoded}

    first = {}
    for k, us, x, r in decoded:
        if x.strip(WS) == "":
            continue
        rep = (r or [None])[0] if r else None
        code = rep["code"] if rep and rep["code"] is not None else 0
        first[k] = (code, rep["prediction"] if code == 200 else None)
    got = {(r.topic, r.partition, r.offset): (r.code, r.prediction) for r in SJ.classify_job(spark, root).collect()}
    assert got == first

    pat = re.compile(r"(?<![^\W_])(?:%s)(?![^\W_])" % "|".join(TEST_LEXICON), re.IGNORECASE)
    lex = {k: len(pat.findall(x)) for k, us, x, r in decoded if x.strip(WS) != ""}
    got = {(r.topic, r.partition, r.offset): r.hits for r in SJ.lexicon_scoring_job(spark, root).collect()}
    assert got == lex

    failed = {k: (o[0], o[1], o[3], x[:100]) for (k, us, x, r), o in
              ((d, outcome[d[0]]) for d in decoded) if o[0] != "ok"}
    got = {(r.topic, r.partition, r.offset): (r.status, r.attempts, r.error, r.preview)
           for r in SJ.failed_messages_job(spark, root).collect()}
    assert got == failed

    funnel = {}
    for k, us, x, r in recs:
        key = (k[0], k[1], us // 86_400_000_000)
        f = funnel.setdefault(key, [0] * 7)
        f[0] += 1
        if x is None:
            continue
        st, _, pred, _ = outcome[k]
        f[1] += 1
        f[2 + ["blank", "ok", "exhausted", "error"].index(st)] += 1
        f[6] += int(st == "ok" and pred == 1)
    got = {(r.topic, r.partition, int(r.day.timestamp()) // 86400): [r.landed, r.decoded, r.blank, r.ok, r.exhausted,
                                                                      r.errors, r.toxic]
           for r in SJ.moderation_funnel_job(spark, root).collect()}
    assert got == funnel

    stats = {}
    for k, us, x, r in decoded:
        st, att, _, _ = outcome[k]
        if st == "blank":
            continue
        s = stats.setdefault((k[0], k[1], us // 3_600_000_000), [0] * 6)
        s[0] += 1
        s[1] += int(st == "ok" and att == 1)
        s[2] += int(st == "ok" and att > 1)
        s[3] += int(st == "exhausted")
        s[4] += int(st == "error")
        s[5] += att
    got = {(r.topic, r.partition, int(r.hour.timestamp()) // 3600): [r.scored, r.first_try, r.retried, r.exhausted,
                                                                       r.errors, r.calls]
           for r in SJ.scorer_attempt_stats_job(spark, root).collect()}
    assert got == stats

    batches = {}
    for k, us, x, r in decoded:
        b = batches.setdefault((us - ORIGIN_US) // 10_000_000, [0, 0, 0])
        b[0] += 1
        b[1 if outcome[k][0] == "ok" else 2] += 1
    got = {r.batch_id: [r.messages, r.successful, r.failed]
           for r in SJ.batch_outcomes_job(spark, root, "2025-06-02 00:00:00").collect()}
    assert got == batches

    second = {k: _retry_from(r, 4) for k, us, x, r in decoded if outcome[k][0] == "exhausted"}
    got = {(r.topic, r.partition, r.offset): (r.status, r.attempts, r.prediction, r.error)
           for r in SJ.dead_letter_retry_job(spark, root).collect()}
    assert got == second
