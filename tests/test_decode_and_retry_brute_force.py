"""Decoding and retries over the landed log against plain-Python readings of the rules."""

import json

import duckdb
import pytest

from moderata.plans import log_jobs as LJ
from moderata.plans import scoring_jobs as SJ

WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


class Pairs(list):
    """A parsed JSON object as its (key, value) pairs, in order."""


def plain(v):
    if isinstance(v, Pairs):
        return {k: plain(x) for k, x in v}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def python_text(raw: bytes | None):
    if raw is None:
        return None
    s = raw.decode("utf-8", errors="replace").lstrip(" \t\r\n")
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=Pairs).raw_decode(s)
    except ValueError:
        return None
    if not isinstance(obj, Pairs):
        return None
    for k, v in obj:
        if k == "text":
            if v is None:
                return None
            if isinstance(v, str):
                return v
            return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)
    return None


def _log(root):
    con = duckdb.connect()
    return con.execute(f"SELECT topic, \"partition\", \"offset\", value FROM '{root}/message_log.parquet' "
                       f"WHERE topic IN ('s3-source', 'internet-sources')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = sorted(((t, p, o, x) for t, p, o, v in _log(root) if (x := python_text(v)) is not None), key=repr)
    got = sorted(((r.topic, r.partition, r.offset, r.text) for r in LJ.decode_messages_job(spark, root).collect()),
                 key=repr)
    assert got == want


def python_retry(replies, blank):
    if blank:
        return ("blank", 0, None, None)
    replies = replies or []
    code = 0
    for k in range(3):
        r = replies[k] if k < len(replies) else None
        code = (r["code"] if r and r["code"] is not None else 0)
        if code == 200:
            return ("ok", k + 1, r["prediction"], None)
        if code == -1:
            return ("error", k + 1, None, "exception")
    return ("exhausted", 3, None, "timeout" if code == 0 else f"http {code}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classify_with_retry_matches_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    con = duckdb.connect()
    scripts = {}
    for t, p, o, replies in con.execute(f"SELECT topic, \"partition\", \"offset\", replies "
                                        f"FROM '{root}/reply_scripts.parquet'").fetchall():
        scripts[(t, p, o)] = replies
    texts = {}
    for t, p, o, v in _log(root):
        x = python_text(v)
        if x is not None:
            texts[(t, p, o)] = x
    want = sorted((k + python_retry(scripts.get(k), x.strip(WS) == "")) for k, x in texts.items())
    got = sorted((r.topic, r.partition, r.offset, r.status, r.attempts, r.prediction, r.error)
                 for r in SJ.classify_with_retry_job(spark, root).collect())
    assert got == want
