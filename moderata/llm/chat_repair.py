"""Repair of conversations whose turns are missing, repeated, blank or in the wrong role.

A conversation is sound if it is empty, or has an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest repair comes from a dynamic program over the rows in order; its state is the role
of the last turn kept. The program runs backwards and gives the cost of repairing the rest, for every state. Of
these cost vectors only about the square root of all are stored, as checkpoints. A walk forward computes each
stretch between checkpoints again and picks the edits on the cheapest path, the first in ASCII order if several tie.

No task needs a whole conversation. Rows are dealt by ranges of (conversation, turn), so a very long conversation
is spread over many tasks and cut into pieces. A piece is summed up by what it costs to pass it from each state
to each other one, and a conversation's pieces are chained by these few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moderata.llm.shared import staged

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Edits as ``repair`` lists them, with the letter that stands for each in an audit.
EDITS = {"K": "K",            # keep
         "D": "D",            # delete
         "U": "R", "A": "R",  # give the row the role user or assistant
         "u": "I", "a": "I"}  # insert an empty turn of a user or an assistant
#: Rows of a conversation that one call of the dynamic program handles, as a power of two.
PIECE_BITS = 14

_SPACE = " \t\n\x0b\x0c\r"
# States: no turn so far, after the system's, after a user's, after an assistant's.
_STATES = range(4)
_FITS = ("user", "user", "assistant", "user")  # the role, beside system, that may follow
_NEXT = (2, 2, 3, 2)  # the state after it


def _own_edits(row: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row itself as (edit, cost, next state). ``row`` is ``s``, ``u`` or ``a`` by the role's initial, ``o``
    for others, in upper case if the text is truncated; ``-`` is a row that has to go."""
    edits = [("D", DELETE_COST, state)]
    if row != "-":
        extra = TRUNCATED_COST * row.isupper()
        if row.lower() == _FITS[state][0]:
            edits.append(("K", extra, _NEXT[state]))
        if row.lower() == "s" and state == 0:
            edits.append(("K", extra, 1))
        edits.append((_FITS[state][0].upper(), REROLE_COST + extra, _NEXT[state]))
    return edits


def _with_inserts(costs: list[float]) -> list[float]:
    for _ in _STATES[1:]:
        costs = [min(costs[s], INSERT_COST + costs[_NEXT[s]]) for s in _STATES]
    return costs


_AT_END = tuple(_with_inserts([0, inf, inf, 0]))


@lru_cache(maxsize=1 << 16)
def _before(row: str, after: tuple) -> tuple[tuple, float]:
    """Costs of repairing from a row on, given those after it: relative to the lowest, and the lowest."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _own_edits(row, s)) for s in _STATES])
    low = min(costs)
    return tuple(c - low for c in costs), low


@lru_cache(maxsize=1 << 16)
def _cheapest(row: str, state: int, after: tuple) -> tuple[str, int]:
    """The cheapest edits up to a row's own, the first in ASCII order, and the state after them."""
    costs, low = _before(row, after)
    edits = ""
    while True:
        left = costs[state] + low
        tight = [(EDITS[e], e, to) for e, cost, to in _own_edits(row, state) if cost + after[to] == left]
        if INSERT_COST + costs[_NEXT[state]] + low == left:
            tight.append(("I", _FITS[state][0], _NEXT[state]))
        letter, edit, state = min(tight)
        edits += edit
        if letter != "I":
            return edits, state


def passing_costs(rows: str) -> list[float]:
    """Cheapest cost of repairing a piece from each state before it (outer) to each state after it (inner)."""
    to = []
    for end in _STATES:
        costs, total = tuple(0 if s == end else inf for s in _STATES), 0
        for row in reversed(rows):
            costs, low = _before(row, costs)
            total += low
        to.append([c + total for c in costs])
    return [to[end][start] for start in _STATES for end in _STATES]


def cheapest_edits(rows: str, state: int = 0, after: tuple = _AT_END, last: bool = True) -> tuple[list[str], int]:
    """Edits for each row of a piece entered in ``state``, and the state after it. ``after`` holds the costs of
    repairing what follows. In the ``last`` piece, turns missing at the end are inserted after the last row."""
    block = isqrt(len(rows)) + 1
    starts, checkpoints, costs = range(0, len(rows), block), [], after
    for start in reversed(starts):
        checkpoints.append(costs)
        for row in reversed(rows[start:start + block]):
            costs, _ = _before(row, costs)
    out = []
    for start in starts:
        part, follow = rows[start:start + block], [checkpoints.pop()]
        for row in reversed(part[1:]):
            follow.append(_before(row, follow[-1])[0])
        for row, costs in zip(part, reversed(follow)):
            edits, state = _cheapest(row, state, costs)
            out.append(edits)
    while last and state in (1, 2):
        out[-1] += _FITS[state][0]
        state = _NEXT[state]
    return out, state


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _passing(rows: pd.Series) -> pd.Series:
    return rows.map(passing_costs)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _costs_after(passing: pd.Series) -> pd.Series:
    """For the pieces of a conversation in order: the costs of repairing what follows each."""
    def chained(pieces):
        after, out = _AT_END, []
        for table in reversed(pieces):
            out.append(after)
            costs = [min(table[4 * s + e] + after[e] for e in _STATES) for s in _STATES]
            after = tuple(c - min(costs) for c in costs)
        return out[::-1]
    return passing.map(chained)


@F.pandas_udf(T.ArrayType(T.StructType().add("edits", "string").add("leaves", "integer")))
def _walks(rows: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """The edits of a piece for each state it may be entered in, which for a first piece is one."""
    def walk(rows, state, after, last):
        edits, leaves = cheapest_edits(rows, state, tuple(after), last)
        return {"edits": ",".join(edits), "leaves": leaves}
    return pd.Series([[walk(r, s, a, z) for s in (_STATES[:1] if f else _STATES)]
                      for r, a, f, z in zip(rows, after, first, last)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _entered(leaves: pd.Series) -> pd.Series:
    """The state in which each piece of a conversation is entered."""
    def chained(pieces):
        states = [0]
        for to in pieces[:-1]:
            states.append(int(to[states[-1]]))
        return states
    return leaves.map(chained)


def repair(conversations: DataFrame) -> DataFrame:
    """One row per row of ``conversations`` (conv_id, turn, role, text): these columns, ``row`` (rises with the
    turn inside a conversation), ``fault`` (blank, duplicate, truncated or null) and ``edits``.

    ``edits`` is the row's part of the cheapest repair in the letters of ``EDITS``: turns inserted before it, what
    happens to itself, and turns inserted after it at the conversation's end. Blank rows and repeats of an earlier
    role and text are deleted. A text is truncated if it does not end in ``.``, ``!`` or ``?``.

    A null role or text counts as one space. Rows without a turn come first. Rows of one turn come by role, by the
    first 64 characters of the text and by a hash of it; equal ones are neighbours. Other columns are left out.
    """
    one_space = F.lit(" ")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", one_space).alias("role"), F.coalesce("text", one_space).alias("text"))
    # The last key spreads equal rows over several tasks.
    order = ["conv_id", "turn", "role", "_start", "_hash", "_any"]
    rows = (rows.withColumn("_start", F.substring("text", 1, 64)).withColumn("_hash", F.xxhash64("text"))
            .withColumn("_any", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
            .drop("_start", "_hash", "_any").withColumn("row", F.monotonically_increasing_id()))
    rows = staged(rows, "conversation-rows")
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    slim = rows.select("row", "conv_id", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                       F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256).alias("said"))
    new = slim.groupBy("conv_id", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))
    judged = staged(slim.join(new, "row", "left").withColumn("fault", fault).select("row", "conv_id", "fault", code.alias("code")), "faults")

    pieces = judged.groupBy("conv_id", F.shiftright("row", PIECE_BITS).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("row", "code"))).alias("r"))
    pieces = staged(pieces.select("conv_id", F.col("r")[0]["row"].alias("start"), F.array_join("r.code", "").alias("rows")), "pieces")
    chain = (pieces.select("conv_id", "start", _passing("rows").alias("passing")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "passing"))).alias("p"))
             .select(F.size("p").alias("n"), F.posexplode(F.arrays_zip("p.start", _costs_after("p.passing").alias("after"))).alias("i", "p"))
             .select("p.start", "p.after", (F.col("i") == 0).alias("first"), (F.col("i") == F.col("n") - 1).alias("last")))
    walks = staged(pieces.join(chain, "start").select("conv_id", "start", _walks("rows", "after", "first", "last").alias("walks")), "walks")
    entered = (walks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", F.col("walks.leaves").alias("leaves")))).alias("p"))
               .select(F.explode(F.arrays_zip("p.start", _entered("p.leaves").alias("state"))).alias("p")).select("p.start", "p.state"))
    edits = (walks.join(entered, "start").select("start", F.posexplode(F.split(F.col("walks")[F.col("state")]["edits"], ",")).alias("i", "edits"))
             .select((F.col("start") + F.col("i")).alias("row"), "edits"))
    return rows.join(judged.select("row", "fault"), "row").join(edits, "row").select(
        "conv_id", "row", "turn", "role", "text", "fault", "edits")


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, row, step (both give the order), role and text."""
    edit = F.col("edit")
    role = F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role"))
    return (repaired.select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where(~edit.isin("D", ""))
            .select("conv_id", "row", "step", role.alias("role"), F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text")))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
_COSTS = {"K": 0, "D": DELETE_COST, "R": REROLE_COST, "I": INSERT_COST}


class _Tally:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.faults = conv_id, [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.digest, self.sep = [], hashlib.sha256(), b""

    def add(self, turn, role, text, fault, edits):
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if fault:
            self.faults[fault] += 1
        for edit in edits:
            letter = EDITS[edit]
            self.audit.append(letter)
            self.cost += _COSTS[letter] + (fault == "truncated" and letter in "KR")
            if letter != "D":
                new = {"u": "user", "a": "assistant"}.get(edit.lower(), role)
                self.digest.update(self.sep + f"{new}:{'' if letter == 'I' else text}".encode())
                self.sep = b"\n"

    def row(self):
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Per conversation of ``conv_ids``: missing turn numbers, faults, neighbours whose roles do not fit, the
    repair's cost, its edits, and the SHA-256 of the repaired ``role:text`` lines.

    Rows of one conversation stream through one task in order, as such a digest needs; none are held back.
    A conversation without rows has zeros, no edits and the digest of the empty text.
    """
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            columns = (batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns)
            for conv_id, *row in zip(*columns):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Tally(conv_id)
                current.add(*row)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    names = [c.split()[0] for c in REPORT.split(", ")]
    rows = (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "row")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "fault", "edits"))
    found = rows.mapInPandas(tally, REPORT).withColumnRenamed("conv_id", "_id")
    none = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conv_ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(none.get(c, 0))).alias(c) for c in names[1:]]))
