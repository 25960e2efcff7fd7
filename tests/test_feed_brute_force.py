"""The feed path over landed polls against plain-Python readings of the rules."""

import json

import duckdb
import pytest

from moderata.plans import ingest_jobs as IJ

WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def _polls(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT feed, epoch_us(fetched_at), payload FROM '{root}/listings.parquet'").fetchall()


def python_comments(root):
    out = []
    for feed, us, payload in _polls(root):
        if payload is None:
            continue
        try:
            obj, _ = json.JSONDecoder().raw_decode(payload.lstrip(" \t\r\n"))
        except ValueError:
            continue
        kids = obj.get("data", {}).get("children") if isinstance(obj, dict) and isinstance(obj.get("data"), dict) \
            else None
        if not isinstance(kids, list):
            continue
        for pos, k in enumerate(kids):
            d = k.get("data") if isinstance(k, dict) and isinstance(k.get("data"), dict) else {}
            body = d.get("body")
            cid = d.get("id")
            out.append((feed, us, pos, None if cid is None else str(cid), body if isinstance(body, str) else None))
    return out


def _us(ts):
    import datetime as dt
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_comments_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = sorted(((r.feed, _us(r.fetched_at), r.pos, r.comment_id, r.body)
                  for r in IJ.listing_comments_job(spark, root).collect()), key=repr)
    assert got == sorted(python_comments(root), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_and_ingest_match_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    best = {}
    for feed, us, pos, cid, body in python_comments(root):
        if body is None or body in ("[deleted]", "[removed]") or body.strip(WS) == "":
            continue
        text = body.strip(WS)
        cand = (us, feed, pos, cid)
        if text not in best or cand < best[text]:
            best[text] = cand
    got = {r.text: (_us(r.fetched_at), r.feed, r.pos, r.comment_id) for r in IJ.dedup_messages_job(spark, root).collect()}
    assert got == best
    progress = IJ.ingest_progress_job(spark, root).orderBy("fetched_at", "feed").collect()
    assert progress[-1].total_sent == len(best)
    published = IJ.comment_ingest_job(spark, root).collect()
    assert sorted(r.text for r in published) == sorted(best)
    for part in {r.partition for r in published}:
        rows = sorted((r for r in published if r.partition == part), key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        order = [(_us(r.fetched_at), r.feed, r.pos) for r in rows]
        assert order == sorted(order)
        assert all(json.loads(bytes(r.value).decode("utf-8")) == {"text": r.text} for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_payload_check_matches_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = {}
    for feed, us, payload in _polls(root):
        if payload is None:
            status, n = "null", None
        else:
            try:
                obj, _ = json.JSONDecoder().raw_decode(payload.lstrip(" \t\r\n"))
            except ValueError:
                obj = ValueError
            if obj is ValueError:
                status, n = "invalid_json", None
            else:
                data = obj.get("data") if isinstance(obj, dict) else None
                kids = data.get("children") if isinstance(data, dict) else None
                status, n = ("ok", len(kids)) if isinstance(kids, list) else ("no_children", None)
        want[(feed, us)] = (status, n)
    got = {(r.feed, _us(r.fetched_at)): (r.status, r.children) for r in IJ.listing_payload_check_job(spark, root).collect()}
    assert got == want
