"""The main text of web pages by a recurrent labeller of blocks.

A page becomes the sequence of its text blocks. Each block is described by the tags, classes and ids
around it and by its words, all hashed, and by a few measures. A bidirectional LSTM reads the whole
sequence and decides for every block whether it belongs to the article, so what stands before and
after a block counts too. The network is plain numpy and is trained on pages composed at fit time:
varied mark-up whose article is known, with the words that real pages have in each kind of block. What
kind a real block is, its page's own tags tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|template|noscript|svg|iframe)\b.*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|$)|<[a-zA-Z][^>]*(?:>|$)",
                    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_SPOKEN = re.compile(r"\w+|©")

PATHS, WORDS, MEASURES, HIDDEN = 192, 512, 5, 12


def blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """Text, path (tags with the words of their classes and ids) and share of linked text of every
    block. Inline tags do not end a block; scripts, styles, titles and comments are not text."""
    out, path, text, linked, at, in_link = [], [], [], 0, 0, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            out.append((joined, tuple(w for _, words in path for w in words), min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = 0 if m[2] else 1
        if tag in INLINE:
            continue
        close()
        if m[2]:
            at_depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at_depth is not None:
                del path[at_depth:]
        elif tag not in VOID:
            if tag in ("p", "li") and path and path[-1][0] == tag:  # their end tags may be left out
                path.pop()
            names = [w for x in _NAMES.findall(m[4]) for w in _WORDS.findall("".join(x).lower())] if m[4] else []
            path.append((tag, (f"<{tag}>", *names)))
    text.append(html[at:])
    close()
    return out


def _slot(word: str, size: int) -> int:
    return xxhash.xxh32_intdigest(word) % size


class _Slots(dict):
    def __missing__(self, path: tuple[str, ...]) -> np.ndarray:
        if len(self) > 20_000:
            self.clear()
        x = np.zeros(PATHS, np.float32)
        x[[_slot(w, PATHS) for w in path]] = 1
        self[path] = x
        return x


class _WordSlots(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = slot = PATHS + _slot(word, WORDS)
        return slot


_PATHS, _WORD_SLOTS = _Slots(), _WordSlots()


def features(page: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """A row per block: its path, all its words hashed, and measures."""
    x = np.zeros((len(page), PATHS + WORDS + MEASURES), np.float32)
    for i, (text, path, linked) in enumerate(page):
        x[i, :PATHS] = _PATHS[path]
        said = {_WORD_SLOTS[w] for w in _SPOKEN.findall(text.lower())}
        if said:
            x[i, list(said)] = 1 / len(said) ** 0.5  # long and short blocks weigh the same
        x[i, -MEASURES:] = (np.log1p(len(text)) / 5, linked, (i + 1) / len(page), text[-1] in ".!?…", text.count(",") > 1)
    return x


# ---- the network --------------------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states for sequences (time, page, feature); padding leaves the state as it was."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    given, out, kept = x @ w + b, [], []
    for t in range(len(x)):
        z = given[t] + h @ u
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        m = mask[t][:, None]
        new = f * c + i * g
        kept.append((h, c, i, f, o, g, np.tanh(new), m))
        h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
        out.append(h)
    return np.stack(out), kept


def _lstm_back(x: np.ndarray, kept: list, dh_all: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of w, u and b from those of all hidden states."""
    dz_all, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros_like(dh_all[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tanh, m = kept[t]
        dh = dh + dh_all[t]
        dnew = m * (dc + dh * o * (1 - tanh * tanh))
        dz = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g * g)])
        dz_all[t] = dz
        du += h.T @ dz
        dh, dc = dz @ u.T + (1 - m) * dh, dnew * f + (1 - m) * dc
    return np.tensordot(x, dz_all, ((0, 1), (0, 1))), du, dz_all.sum((0, 1))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 42):
        rng, size = np.random.default_rng(seed), PATHS + WORDS + MEASURES
        shapes = [(size, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN,), (1,)]
        self.weights = [(rng.standard_normal(s) * 0.1).astype(np.float32) for s in shapes]

    def _read(self, pages: list[np.ndarray]):
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for k, p in enumerate(pages):
            x[:len(p), k] = p
        mask = (np.arange(len(x))[:, None] < lengths).astype(np.float32)
        wf, uf, bf, wb, ub, bb, v, bias = self.weights
        ahead, kept_a = _lstm(x, mask, wf, uf, bf)
        back, kept_b = _lstm(x[::-1], mask[::-1], wb, ub, bb)
        h = np.concatenate([ahead, back[::-1]], 2)
        return x, mask, kept_a, kept_b, h, _sigmoid(h @ v + bias[0])

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability that each block belongs to the article. Pages of like length go together."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            n = max(1, min(256, 20_000 // len(pages[order[-1]])))
            some, order = order[-n:], order[:-n]
            p = self._read([pages[k] for k in some])[-1]
            for j, k in enumerate(some):
                out[k] = p[:len(pages[k]), j]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, batch: int = 32, rate: float = 0.01,
            seed: int = 42) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        m1, m2, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for some in np.split(order, range(batch, len(order), batch)):
                x, mask, kept_a, kept_b, h, p = self._read([pages[k] for k in some])
                y = np.zeros_like(p)
                for j, k in enumerate(some):
                    y[:len(labels[k]), j] = labels[k]
                d = (p - y) * mask / mask.sum()
                dh = d[:, :, None] * self.weights[6]
                grads = [*_lstm_back(x, kept_a, dh[:, :, :HIDDEN], self.weights[1]),
                         *_lstm_back(x[::-1], kept_b, dh[::-1, :, HIDDEN:], self.weights[4]),
                         np.tensordot(d, h, ((0, 1), (0, 1))), np.array([d.sum()], np.float32)]
                step += 1
                for w, g, a, b in zip(self.weights, grads, m1, m2):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= (rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


# ---- training pages -----------------------------------------------------------------------------

#: Mark-up that surrounds the article on the pages composed for training, and other parts of a page.
ARTICLE = """<article>|<main>|<main><article>|<div class="content">|<div id="content">|<div class="post-content">|<div class="entry">
<div class="article-body">|<section class="story">|<div id="main"><div class="text">|<div class="page"><article class="post">|<div>"""
OTHER = {
    "before": """<nav><ul><li>|<header>|<div class="menu"><ul><li>|<div id="header">|<ul class="nav"><li>|<div class="breadcrumbs">
<div class="cookie-notice">|<div class="banner">|<div class="ad">|<div class="top-bar">|<form class="search">|<div role="navigation">|<div class="notice">""",
    "within": """<aside>|<div class="ad">|<div class="advert">|<div class="share social">|<div class="related">|<form>
<div class="newsletter-signup">|<figure class="sponsored">|<nav class="toc">|<div class="promo">""",
    "after": """<footer>|<div id="footer">|<div class="sidebar">|<aside>|<section class="comments"><div class="comment"><p>
<div id="comments"><p>|<div class="related">|<ol class="comment-list"><li><p>|<div class="copyright">|<div class="ad">|<form class="reply">|<div class="widget">""",
}
_CLOSE = re.compile(r"<(\w+)[^>]*>")


def _wrap(opened: str, inner: str) -> str:
    return opened + inner + "".join(f"</{t}>" for t in reversed(_CLOSE.findall(opened)))


def words_by_kind(pages: list[list[tuple[str, tuple[str, ...], float]]]) -> dict[str, list[str]]:
    """The words of article, nav, aside and footer blocks as often as they occur, and of those ``outside``
    an article that no such tag marks: notices, adverts, comments. A kind that no page has takes the words
    of the other blocks outside articles, or else all words."""
    said: dict[str, list[str]] = {kind: [] for kind in ("article", "nav", "aside", "footer", "outside")}
    for page in pages:
        has_article = any("<article>" in path or "<main>" in path for _, path, _ in page)
        for text, path, _ in page:
            kind = next((k for k in ("nav", "aside", "footer") if f"<{k}>" in path), None)
            if kind is None and has_article:
                kind = "article" if "<article>" in path or "<main>" in path else "outside"
            if kind:
                said[kind] += text.split()
    every = [w for page in pages for text, _, _ in page for w in text.split()] or ["word"]
    # A word that a kind has seldom may be there by chance; any word stands in for it.
    rng = np.random.default_rng(len(every))
    for kind, words in said.items():
        times = Counter(words)
        words = words * (1 + _LEAST // max(len(words), 1))
        said[kind] = [w if times[w] >= _OFTEN else every[i] for w, i in zip(words, rng.integers(0, len(every), len(words)))]
    others = [w for kind, words in said.items() if kind != "article" for w in words]
    return {kind: words or (kind != "article" and (said["outside"] or others)) or every for kind, words in said.items()}


def _kind(opened: str) -> str:
    """Whose words stand in a part of the page that is opened so."""
    return next((kind for kind, signs in (("nav", "<nav|menu|header|breadcrumbs|navigation|top-bar"), ("footer", "footer|copyright"),
                                          ("aside", "<aside|sidebar|related|widget")) if re.search(signs, opened)), "outside")


def composed_page(words: dict[str, list[str]], rng: np.random.Generator) -> str:
    """A made-up page. Every article word starts with a mark that no other has,
    so the labels can be read off the parsed blocks. Where mark-up tells the parts apart, many blocks speak with the words
    of another kind, as real ones do. On some pages all parts are plain, and only words tell."""
    plain = rng.random() < _PLAIN

    def say(n: int, mark: str = "", kind: str = "article") -> str:
        if not plain and rng.random() < _BORROWED:
            kind = str(rng.choice(list(words)))
        w = [mark + words[kind][i] for i in rng.integers(0, len(words[kind]), n)]
        w = [x + "," if rng.random() < 0.08 else x for x in w]
        return " ".join(w).capitalize() + ("." if n > 6 or rng.random() < 0.5 else "")

    def other(where: str) -> str:
        opened = "<div>" if plain else rng.choice(re.split(r"[|\n]", OTHER[where]))
        kind = _kind(opened)
        if "<li>" in opened and "comment" not in opened:
            items = "".join(f"<li><a href='/'>{say(int(rng.integers(1, 4)), kind=kind)}</a></li>" for _ in range(int(rng.integers(2, 8))))
            return _wrap(opened.replace("<li>", ""), items)
        owner = f"© {say(1, kind=kind)} · " if ("footer" in opened or "copyright" in opened) and rng.random() < 0.6 else ""
        return "".join(_wrap(opened, owner + say(int(rng.integers(2, 30)), kind=kind)) for _ in range(int(rng.integers(1, 3))))

    parts = [f"<h1>{say(int(rng.integers(3, 12)), _MARK)}</h1>"] * int(rng.random() < 0.8)
    for _ in range(int(rng.integers(1, 12))):
        tag = rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "div"])
        parts.append(f"<{tag}>{say(int(rng.integers(1, 80)), _MARK)}</{tag}>")
        if rng.random() < 0.08:
            parts.append(other("within"))
    article = _wrap("<div>" if plain else rng.choice(re.split(r"[|\n]", ARTICLE)), "".join(parts))
    before = "".join(other("before") for _ in range(int(rng.integers(0, 4))))
    after = "".join(other("after") for _ in range(int(rng.integers(0, 4))))
    body = before + article + after
    return f"<html><body>{_wrap('<div class=\"wrapper\">', body) if rng.random() < 0.3 else body}</body></html>"


_MARK = "\ue000"  # a private character
_PLAIN, _BORROWED = 0.15, 0.8  # shares of pages without telling mark-up, and of blocks on others with another kind's words
_OFTEN, _LEAST = 5, 20_000  # times a word tells its kind from, and words that a kind is dealt at least


def train(pages: DataFrame, sample_pages: int = 400, sample_chars: int = 200_000, composed: int = 1200, seed: int = 42,
          html: str = "html") -> BlockLabeller:
    """Trains on ``composed`` made-up pages with the words of at most ``sample_pages`` real ones, each read to its end.

    The sample is drawn by a hash of the pages, so the same pages give the same model whatever files they lie in. Pages
    of more than ``sample_chars`` characters are not drawn; their article is extracted like any other.
    """
    drawn = pages.where(F.length(html) <= sample_chars).select(F.xxhash64(F.lit(seed), html).alias("at"), F.col(html).alias("h"))
    # Only hashes are ranked, so a task sends no page that is not drawn. Equal pages count once.
    places = [r["at"] for r in drawn.select("at").distinct().orderBy("at").limit(sample_pages).collect()]
    sample = (drawn.where(F.col("at") <= places[-1]).groupBy("at").agg(F.any_value("h").alias("h")).orderBy("at").collect()
              if places else [])
    words = words_by_kind([blocks(r.h) for r in sample])
    rng, xs, ys = np.random.default_rng(seed), [], []
    for _ in range(composed):
        page = blocks(composed_page(words, rng))
        ys.append(np.array([_MARK in text for text, _, _ in page], np.float32))
        xs.append(features([(text.replace(_MARK, ""), path, linked) for text, path, linked in page]))
    return BlockLabeller(seed).fit(xs, ys)


def _together(pages: Iterable[list]) -> Iterator[list[list]]:
    """Pages in lots of at most 500 and about 20,000 blocks, which bounds their features in memory."""
    lot, size = [], 0
    for page in pages:
        lot.append(page)
        size += len(page)
        if len(lot) == 500 or size > 20_000:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def main_text(html: str | Column, model: BlockLabeller) -> Column:
    """The article of every whole page: its blocks in order, joined by a space. Null pages and pages
    without an article give the empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for parsed in _together(blocks(h or "") for h in pages):
            for page, p in zip(parsed, model.predict([features(page) for page in parsed])):
                out.append(" ".join(text for (text, _, _), x in zip(page, p) if x >= 0.5))
        return pd.Series(out, dtype=object)
    return extract(html)
