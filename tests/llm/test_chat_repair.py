"""Repaired conversations against a plain reading of the rules. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from moderata.llm import chat_repair

COLUMNS = "conv_id long, turn int, role string, text string, fault string, row string"


def cheapest(rows):
    """(cost, audit, lines) of the best repair of (role, text, fault) rows: grows every sequence of edits, keeping
    the best of those that used as many rows and left equal roles at the end."""
    best = {(0, ""): (0, "", ())}
    full = []
    for i in range(len(rows) + 1):
        for _ in range(4):  # up to four turns inserted before a row or at the end
            for (at, kept), (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    offer(best, (at, kept), at, role, (cost + 2, audit + "I", lines + (f"{role}:",)))
        if i == len(rows):
            full = [b for (_, kept), b in best.items() if kept in ("", "a")]
            break
        role, text, fault = rows[i]
        after = {}
        for (at, kept), (cost, audit, lines) in best.items():
            offer(after, (at, kept), i + 1, None, (cost + 3, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                offer(after, (at, kept), i + 1, role, (cost + extra, audit + "K", lines + (f"{role}:{text}",)))
                for new in ("user", "assistant"):
                    offer(after, (at, kept), i + 1, new, (cost + 2 + extra, audit + "R", lines + (f"{new}:{text}",)))
        best = after
    return min(full)


def offer(best, state, at, role, found):
    kept = state[1]
    if role is not None:
        if (kept[-1:], role[:1]) not in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
            return
        kept = role[:1]
    if (at, kept) not in best or found < best[at, kept]:
        best[at, kept] = found


def plain_report(rows):
    """The report's row, without conv_id, for (turn, role, text) rows of one conversation in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    seen, faults = set(), []
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, lines = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults)])
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(rng):
    out = {}
    for conv in range(120):
        n = rng.choice([1, 2, 3, 5, 8, 13])
        turns = sorted(rng.sample(range(20), n))
        out[conv] = [(t, rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
                      rng.choice([f"Turn {t}.", f"Well {t}", "Yes!", "so", " \t", "", None, f"Why {t}? \n"])) for t in turns]
    out[120] = [(None, "user", "First."), (3, "user", "Hi."), (3, "user", "Hi."), (4, "assistant", "word " * 50_000 + ".")]
    out[121] = [(i, ("user", "assistant")[i % 2 ^ (i % 7 == 3)], f"No. {i}" + "." * (i % 5 > 0)) for i in range(400)]
    return out


@pytest.mark.parametrize("piece_bits", [1, 4, 14])
def test_report_equals_trying_every_edit(spark, monkeypatch, piece_bits):
    """Long conversations are cut into pieces; the result does not depend on their length."""
    monkeypatch.setattr(chat_repair, "PIECE_BITS", piece_bits)
    rows = conversations(random.Random(piece_bits))
    some = [(c, *row, "x", "y") for c, turns in rows.items() for row in turns] + [(None, 1, "user", "Hello.", "x", "y")]
    random.Random(1).shuffle(some)
    chats = spark.createDataFrame(some, COLUMNS).repartition(3)
    repaired = chat_repair.repair(chats)
    ids = spark.createDataFrame([(c,) for c in [*rows, 999, None]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in chat_repair.report(repaired, ids).collect()}
    none = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: plain_report(turns) for c, turns in rows.items()} | {999: none, None: plain_report([(1, "user", "Hello.")])}

    lines = {}
    for r in sorted(chat_repair.repaired_turns(repaired).where("conv_id is not null").collect()):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()} == {
        c: r[-1] for c, r in got.items() if c is not None and r[-1] != none[-1]}


def test_no_conversations(spark):
    chats = spark.createDataFrame([], COLUMNS)
    assert chat_repair.report(chat_repair.repair(chats), chats).collect() == []
