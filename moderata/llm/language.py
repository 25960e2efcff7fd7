"""Language identification in two steps: first the language family, then the language in it.

Texts are read whole as hashed byte trigrams of their letters. One linear support vector machine
per family decides the family; within it, one machine for every two languages decides between them,
and the language with most wins is taken. Close languages are so told apart by what differs between
them, not by what sets both apart from the rest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Families of common languages by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo is nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
UNDETERMINED = "und"
DIMENSIONS = 4096

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def features(text: str) -> np.ndarray:
    """Unit vector of the hashed byte trigrams of a whole text: square roots of their counts.
    Lower case; whatever is no letter counts as a space."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    if len(b) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    x = b.astype(np.uint32)
    hashed = ((x[:-2] * 65536 + x[1:-1] * 256 + x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - 12)
    counts = np.bincount(hashed, minlength=DIMENSIONS).astype(np.float32)
    counts[_BLANK] = 0
    return np.sqrt(counts / max(counts.sum(), 1))


_BLANK = int((np.full(1, 0x202020, np.uint32) * np.uint32(2654435761) >> np.uint32(32 - 12))[0])


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 100) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge
    loss, by accelerated gradient descent. ``y`` is 1 or -1; both classes weigh the same."""
    y = y.astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - (penalty * ahead - 2 * ((share * slack * y) @ x)) / np.float32(4 + penalty)
        ahead, w = step + np.float32(k / (k + 3)) * (step - w), step
    return w


class LanguageModel:
    def __init__(self, x: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
        family = {lang: of.get(lang.lower()[:2] if lang[2:3] in "-_" else lang.lower(), lang) for lang in self.langs}
        self.families = [[lang for lang in self.langs if family[lang] == f] for f in sorted(set(family.values()))]
        labels = np.array(langs)
        self.between_families = [fit_svm(x, np.where(np.isin(labels, f), 1, -1)) for f in self.families
                                 if len(self.families) > 1]
        self.pairs = {}
        for a, b in (p for f in self.families for p in combinations(f, 2)):
            both = np.isin(labels, [a, b])
            self.pairs[a, b] = fit_svm(x[both], np.where(labels[both] == a, 1, -1))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The language, and how clear the decisions were: 1 far from every border, 0.5 on one."""
        score = 1.0
        family = self.families[0]
        if self.between_families:
            margins = np.array([x @ w[:-1] + w[-1] for w in self.between_families])
            best, second = np.sort(margins)[::-1][:2]
            family, score = self.families[int(margins.argmax())], _clear(best - second)
        wins = dict.fromkeys(family, 0.0)
        for a, b in combinations(family, 2):
            w = self.pairs[a, b]
            p = _clear(2 * (x @ w[:-1] + w[-1]))
            wins[a if p >= 0.5 else b] += 1 + max(p, 1 - p) / len(family)
        lang = max(wins, key=wins.get)
        for (a, b), w in self.pairs.items():
            if lang in (a, b):
                p = _clear(2 * (x @ w[:-1] + w[-1]))
                score = min(score, p if lang == a else 1 - p)
        return lang, float(score)


def _clear(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))))


def learn(labelled: DataFrame, sample_rows: int = 2000, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> LanguageModel | None:
    """Fits the model on at most ``sample_rows`` labelled documents, as many of each language as
    there are, picked by a hash of their doc_id. Rows without text, language or doc_id are not used.
    None if no row is left."""
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    langs = rows.select("lang").distinct().count()
    if not langs:
        return None
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (rows.select("doc_id", "lang").withColumn("n", F.row_number().over(pick))
           .where(F.col("n") <= max(sample_rows // langs, 1)).select("doc_id", "lang"))

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tobytes())
    # At most sample_rows ids.
    sample = rows.join(F.broadcast(ids), ["doc_id", "lang"]).select("doc_id", "lang", vector("text").alias("x")).collect()
    sample.sort(key=lambda r: (r.doc_id, r.lang, r.x))
    return LanguageModel(np.stack([np.frombuffer(r.x, np.float32) for r in sample]), [r.lang for r in sample])


def language(text: str | Column, model: LanguageModel | None) -> Column:
    """``struct<lang, score>`` of every whole text. ``und`` with score 0 for null texts, texts without
    a letter, and all texts if there is no model."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = [model.predict(features(t)) if model and t and any(map(str.isalpha, t)) else (UNDETERMINED, 0.0)
               for t in texts]
        return pd.DataFrame(out, columns=["lang", "score"])
    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents by a checksum of their doc_id, never learned from.
    False for rows without a doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
