"""Figures of texts against a plain reading, and votes against known truth. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from moderata.llm import jobs, quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_figures(text):
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    letters = [sum(c.isalpha() for c in w) for w in words]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside), len(lines), max(Counter(words).values(), default=0),
            sum(w.isupper() and len(w) > 1 for w in words), letters.count(0), sum(map(len, words)) - sum(letters))


def texts():
    rng = random.Random(3)
    some = ["", " \n\t", "one", "a b c d e f g h", "a " * 9, "a b c d e f g h a b c d e f g h", "x\n\nx\n x\nx\r\n", "ÄÖ ab# 12   é ü", "#" * 30]
    for _ in range(60):
        n = rng.choice([7, 8, 9, 15, 40, 200])
        words = rng.choices("ab Éa B2 c# 😀 ## xyz".split(), [8, 1, 1, 1, 1, 1, 9], k=n)
        start = rng.randrange(n)
        some.append(rng.choice([" ", "\n", " \r\n"]).join(words + words[start:start + 12]))
    return some


def test_figures_equal_a_plain_reading():
    some = texts()
    want = [plain_figures(t) for t in some]
    assert [tuple(row) for row in quality.figures([t.encode() for t in some]).tolist()] == want
    assert [tuple(quality.figures([t.encode()])[0].tolist()) for t in some] == want


def test_posteriors_find_the_truth_behind_votes():
    """Nine texts in ten are good; the rules differ in how often they vote and err."""
    rng = np.random.default_rng(5)
    good = rng.random(40_000) < 0.9
    says_bad = np.column_stack([rng.random(len(good)) < np.where(good, fp, tp) for fp, tp in
                                [(0.01, 0.7), (0.02, 0.6), (0.05, 0.8), (0.1, 0.5), (0.03, 0.9), (0.3, 0.3)]])
    abstains = rng.random(says_bad.shape) < 0.2
    cast = np.where(abstains, "0", np.where(says_bad, "-", "+"))
    patterns, which, counts = np.unique(["".join(row) for row in cast], return_inverse=True, return_counts=True)
    found = quality.posteriors(patterns.tolist(), counts.tolist())[which]
    all_must_pass = ~(cast == "-").any(1)
    assert ((found > 0.5) == good).mean() > 0.97 > 0.75 > (all_must_pass == good).mean()
    assert abs(found.mean() - 0.9) < 0.02
    assert quality.posteriors([], []).size == 0


def test_judged_texts(spark):
    rng = random.Random(7)
    clean = lambda: " ".join("".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 8))) for _ in range(120)).capitalize() + "."
    rows = [(i, clean(), "a", "b") for i in range(300)]
    rows += [(300 + i, " ".join(w + "$%#" for w in clean().split()), "a", "b") for i in range(20)]
    rows += [(320 + i, clean().upper().replace(" ", "!! "), "a", "b") for i in range(20)]
    rows += [(400, None, "a", "b"), (401, "", "a", "b"), (402, "word " * 400_000, "a", "b"), (0, rows[0][1], "a", "b"), (None, clean(), "a", "b")]
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, good string, n_words string")).collect()
    assert len(got) == len(rows)
    verdict = {r.doc_id: r.good >= 0.5 for r in got}
    assert all(verdict[i] for i in [*range(300), None]) and not any(verdict[i] for i in [*range(300, 340), 402])
    assert {r.votes for r in got if r.doc_id in (400, 401)} == {"0" * len(quality.RULES)}


def test_verdicts_agree_with_people(spark, data_dir):
    """Of the documents that people judged, few bad ones stay and few good ones go. No label was used to judge."""
    folder = f"{data_dir}/sf0.1"
    rows = (jobs.judge_documents_job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .where("not base_failed and quality is not null").select("kept", "quality").collect())
    share = lambda q: np.mean([r.kept for r in rows if r.quality == q])
    assert share(1) > 0.98 and share(0) < 0.1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_job_columns(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.judge_documents_job(spark, folder).collect()
    assert {r.doc_id for r in got} == texts.keys()
    for r in got:
        n, chars, symbols, lines, repeated, *_ = plain_figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert r.kept is (not r.base_failed and r.good >= 0.5)
