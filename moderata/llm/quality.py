"""Quality of texts from rules that vote, without labels.

Each rule looks at one figure of a text and votes that the text is good or bad, or abstains. Rules err, and some
more than others. Expectation-maximisation over the votes on all texts estimates how often each rule votes what
on good and on bad texts, and from that each text gets a probability of being good. A text goes only when the
votes together speak against it, not as soon as one rule fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moderata.llm.shared import staged

WINDOW = 8  # words
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_BATCH = 1 << 22  # bytes of text that are measured at a time


class Rule(NamedTuple):
    """Votes good while ``part / whole`` is at most ``good``, bad if it exceeds ``bad``, and abstains between."""
    name: str
    part: str
    whole: str
    good: float
    bad: float


RULES = [
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("repeated passages", "n_repeat_words", "n_words", 0.05, 0.2),
    Rule("one word all over", "n_top_word", "n_words", 0.12, 0.3),
    Rule("capitals", "n_capital_words", "n_words", 0.1, 0.3),
    Rule("words without letters", "n_letterless", "n_words", 0.1, 0.2),
    Rule("other characters than letters", "n_other_chars", "word_chars", 0.15, 0.25),
    Rule("long words", "word_chars", "n_words", 10, 15),
    Rule("short words", "n_words", "word_chars", 1 / 3, 1 / 2.5),
]
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_top_word", "n_capital_words", "n_letterless",
           "n_other_chars"]


# ---- figures of texts -------------------------------------------------------------------------------

def _repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW`` that occurs again in the same text. Numbers of windows twice as
    long are given to pairs of shorter ones, so equal numbers are equal windows."""
    number, length = words, 1
    while length < WINDOW:
        pair = number[:-length].astype(np.int64) << 32 | number[length:]
        number, length = np.unique(pair, return_inverse=True)[1], 2 * length
    inside = np.flatnonzero(text[WINDOW - 1:] == text[:len(number)])
    _, which, times = np.unique(text[inside] << 32 | number[inside], return_inverse=True, return_counts=True)
    starts = inside[times[which] > 1]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return np.cumsum(cover[:-1]) > 0


def _lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def figures(texts: list[bytes]) -> np.ndarray:
    """A row of ``FIGURES`` for each text. Words are split at ASCII white space, lines at line feeds."""
    ids: dict[bytes, int] = {}
    split = [text.split() for text in texts]
    n_words = np.array([len(words) for words in split], np.int64)
    words = np.fromiter((ids.setdefault(w, len(ids)) for some in split for w in some), np.int64, n_words.sum())
    known = [w.decode() for w in ids]
    capital = np.array([w.isupper() and len(w) > 1 for w in known], bool)
    letters = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in known], np.int64)
    chars = np.array([len(w) for w in known], np.int64)
    symbols = np.array([len(w) - len(w.translate(None, _SYMBOLS)) for w in ids], np.int64)

    text = np.repeat(np.arange(len(texts)), n_words)
    total = lambda x: np.bincount(text, x[words] if len(known) else None, len(texts)).astype(np.int64)
    repeated = np.bincount(text[_repeats(words, text)] if len(words) >= WINDOW else [], minlength=len(texts))
    top = np.zeros(len(texts), np.int64)
    each, times = np.unique(text << 32 | words, return_counts=True)
    np.maximum.at(top, each >> 32, times)
    lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 2)
    return np.column_stack([n_words, total(chars), total(symbols), lines[:, 1], repeated, lines[:, 0], top, total(capital), total(letters == 0),
                            total(chars - letters)])


def _in_parts(texts: pd.Series) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size > _BATCH:
            yield part
            part, size = [], 0
    yield part


def measured(text: str = "text") -> Column:
    """The ``FIGURES`` of a text column as a struct of longs; null counts as the empty text."""
    @F.pandas_udf(", ".join(f"{name} long" for name in FIGURES))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(np.vstack([figures(part) for part in _in_parts(texts)]), columns=FIGURES)
    return measure(F.coalesce(F.col(text), F.lit("")).cast("binary"))


# ---- votes ------------------------------------------------------------------------------------------

#: What rules are taken to vote (bad, abstain, good) before any text is seen, as 20 texts of each kind. It matters
#: for flaws that only a few texts have.
_ON_GOOD, _ON_BAD = np.array([0.5, 1, 18.5]), np.array([8.0, 2, 10])


def votes(rules: list[Rule] = RULES) -> Column:
    """The rules' votes as a string: ``+`` good, ``-`` bad, ``0`` abstained. A text without words gets no vote."""
    def vote(rule):
        part, whole = F.col(rule.part), F.col(rule.whole)
        return F.when(whole == 0, "0").when(part > rule.bad * whole, "-").when(part <= rule.good * whole, "+").otherwise("0")
    return F.concat(*map(vote, rules))


def posteriors(patterns: list[str], counts: list[int], rounds: int = 200) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes, by expectation-maximisation.

    The rules are taken to err independently of each other once it is known whether a text is good.
    """
    if not patterns:
        return np.zeros(0)
    cast = np.array([[("-", "0", "+").index(v) for v in p] for p in patterns])
    n, rules = np.array(counts, float), cast.shape[1]
    # One bad vote outweighs the good ones at first: rules look for different flaws.
    good = np.where((cast == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        before = good
        odds = np.log((n @ good + 1) / (n @ (1 - good) + 1)) * np.ones(len(n))
        for r in range(rules):
            table = [np.bincount(cast[:, r], n * w, 3) + known for w, known in ((good, _ON_GOOD), (1 - good, _ON_BAD))]
            odds += np.log(table[0] / table[0].sum())[cast[:, r]] - np.log(table[1] / table[1].sum())[cast[:, r]]
        good = 1 / (1 + np.exp(-odds.clip(-500, 500)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def judged(docs: DataFrame, text: str = "text", id_columns: tuple[str, ...] = ("doc_id",), rules: list[Rule] = RULES) -> DataFrame:
    """One row per text: the id columns, its ``FIGURES``, ``votes`` and ``good``, the probability that it is good.

    The driver gets the number of texts for each pattern of votes, of which there are 3 to the power of the number of
    rules at most. A null text counts as empty; rules abstain on a text without words.
    """
    # Texts are measured once; after that only figures move.
    table = docs.select(*id_columns, measured(text).alias("f")).select(*id_columns, "f.*").withColumn("votes", votes(rules))
    table = staged(table, "votes")
    seen = table.groupBy("votes").count().collect()
    good = posteriors([r["votes"] for r in seen], [r["count"] for r in seen])
    chances = F.create_map(*[F.lit(x) for r, g in zip(seen, good) for x in (r["votes"], float(g))]) if seen else F.lit(None)
    return table.withColumn("good", chances[F.col("votes")] if seen else F.lit(None).cast("double"))
