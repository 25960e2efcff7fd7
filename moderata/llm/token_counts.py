"""Token counts of whole texts by a finite-state transducer compiled from a sentencepiece BPE model.

Merging is greedy, so a split into tokens is the model's own exactly if every two neighbours, merged
on their own, stay as they are. Reading a text from the left it is therefore enough to remember, for
each place where a token may still have begun, the characters since then and the token before it.
These memories are the states. A transition reads one character and carries how many tokens the
text read so far gained. States are made when a text first needs them.

No piece goes on over the start of white space, so every word that begins there starts in the same state. Long words, as
in Chinese texts or encoded data, are cut into spans. A span maps the state before it to the state after it and the
tokens gained. All spans of many texts are read side by side, one character of each at a time, each from the state that
the characters just before it lead to. A scan then composes the maps from the left; where a span was read from another
state than the one it is reached in, it is read again from that one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm

_SPACE = "▁"
_STATES = 200_000       # states that a worker keeps; when there are more it starts again
_AT_ONCE = 2_000_000    # characters read side by side
_SPAN = 512             # characters of a span
_LEAD = 32              # characters before a span that are read to foresee its first state
_CHAR_BITS = 21
_GAIN_BITS = 8


class Transitions:
    """A hash table in arrays from (state, character) to (state, tokens gained), for many keys at a time."""

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros(1 << bits, np.int64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, -1 where there is none."""
        at = self._home(keys)
        seen = self.keys[at]
        out = np.where(seen == keys, self.values[at], -1)
        left = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            seen = self.keys[at[left]]
            hit = seen == keys[left]
            out[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (seen >= 0)]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds new, distinct keys."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            old = self.keys >= 0
            keys, values = np.concatenate([self.keys[old], keys]), np.concatenate([self.values[old], values])
            self.__init__(max(self.bits + 1, int(2 * len(keys)).bit_length()))
        self.used += len(keys)
        at = self._home(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]], self.values[at[free]] = keys[free], values[free]
            lost = self.keys[at] != keys  # taken before, or by another new key
            keys, values, at = keys[lost], values[lost], (at[lost] + 1) & (len(self.keys) - 1)


class CountingTransducer:
    def __init__(self, model: bytes):
        proto = spm.ModelProto.FromString(model)
        norm, kinds = proto.normalizer_spec, spm.ModelProto.SentencePiece
        pieces = [p for p in proto.pieces if p.type == kinds.NORMAL]
        if (proto.trainer_spec.model_type != spm.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
                or any(_SPACE in p.lstrip(_SPACE) for p in (x.piece for x in pieces))):
            raise ValueError("only BPE models with byte fallback, no normalisation and no own symbols can be compiled")
        # When a piece is made: characters are there from the start, then the best score comes first.
        self.made = {p.piece: -1 if len(p.piece) == 1 else i
                     for i, p in enumerate(sorted(pieces, key=lambda p: -p.score))}
        self.halves: dict[str, tuple[str, str]] = {}
        for piece, when in sorted(self.made.items(), key=lambda x: x[1]):
            for i in range(1, len(piece)):
                a, b = piece[:i], piece[i:]
                if self.made.get(a, when) < when and self.made.get(b, when) < when and self._stay_apart(a, b, when):
                    self.halves[piece] = a, b
                    break
        self.tokens_made = {p for p in self.made if len(p) == 1 or p in self.halves}
        self.begun = {p[:i] for p in self.tokens_made for i in range(1, len(p))}
        self._forget()

    def _forget(self) -> None:
        self.numbers = {((("", "", 0)),): 0}
        self.states = [((("", "", 0)),)]
        self.steps = Transitions()

    def _stay_apart(self, left: str, right: str, until: int) -> bool:
        """True if the two tokens, side by side, do not merge across their border before ``until``.

        Goes back in time: the half made later is undone, which shows the pieces that touched the border
        before. Of equal merges the left one comes first.
        """
        made = self.made
        while True:
            if made.get(left + right, until) < until:
                return False
            a, b = made[left], made[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                until, left = a, self.halves[left][1]
            else:
                until, right = b + 1, self.halves[right][0]

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """The transition: the next state, and the tokens gained."""
        if char not in self.made:  # one token per byte, and nothing merges with it
            return 0, len(char.encode("utf-8", "replace"))
        reads = [(read + char, before, n) for read, before, n in self.states[state]]
        piece, gained = next((read, n + 1) for read, before, n in reads if read in self.tokens_made
                             and (not before or self._stay_apart(before, read, len(self.made))))
        new = (*((read, before, n - gained) for read, before, n in reads if read in self.begun), ("", piece, 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        return self.numbers[new], gained

    def _advance(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Reads one character in every state. Returns next state and gain, packed."""
        keys = states << _CHAR_BITS | chars
        steps = self.steps.find(keys)
        new = np.unique(keys[steps < 0])
        if len(new):
            made = [self._step(key >> _CHAR_BITS, chr(key & (1 << _CHAR_BITS) - 1)) for key in new.tolist()]
            self.steps.add(new, np.array([state << _GAIN_BITS | gained + 128 for state, gained in made]))
            steps = self.steps.find(keys)
        return steps

    def tokens(self, texts: list[str]) -> np.ndarray:
        """Tokens of every whole text as the library counts them, without special tokens."""
        out, first = np.zeros(len(texts), np.int64), 0
        while first < len(texts):
            last, chars = first, 0
            while last < len(texts) and chars < _AT_ONCE:
                chars += len(texts[last])
                last += 1
            out[first:last] = self._tokens(texts[first:last])
            first = last
        return out

    def _tokens(self, texts: list[str]) -> np.ndarray:
        if len(self.states) > _STATES:
            self._forget()
        read = "".join([_SPACE + t for t in texts]).replace(" ", _SPACE)
        chars = np.frombuffer(read.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        space = chars == ord(_SPACE)
        cut = space & ~np.concatenate([[False], space[:-1]])
        cut[begins[:-1]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(chars))
        spans = -(-lengths // _SPAN)
        ends = np.cumsum(spans)
        nth = np.arange(ends[-1]) - np.repeat(ends - spans, spans)
        at = np.repeat(starts, spans) + nth * _SPAN
        size = np.minimum(np.repeat(lengths, spans) - nth * _SPAN, _SPAN)
        before, later = np.zeros(len(at), np.int64), np.flatnonzero(nth)
        before[later], _ = self._read(chars, before[later], at[later] - _LEAD, np.full(len(later), _LEAD))
        after, gains = self._read(chars, before, at, size)
        self._compose(chars, at, size, before, after, gains, ends[spans > 1] - spans[spans > 1], ends[spans > 1])
        counts = np.add.reduceat(gains, np.searchsorted(at, begins[:-1]))
        return np.where(np.diff(begins) > 1, counts, 0)

    def _read(self, chars: np.ndarray, before: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads many spans side by side from the states ``before``. Returns the states after them and the tokens gained."""
        longest_first = np.argsort(-size, kind="stable")
        at, size, states = at[longest_first], size[longest_first], before[longest_first]
        sums = np.zeros(len(at), np.int64)
        for k in range(size[0] if len(size) else 0):
            n = np.searchsorted(-size, -k)  # spans longer than k
            steps = self._advance(states[:n], chars[at[:n] + k])
            states[:n] = steps >> _GAIN_BITS
            sums[:n] += (steps & (1 << _GAIN_BITS) - 1) - 128
        after, gains = np.empty_like(states), np.empty_like(sums)
        after[longest_first], gains[longest_first] = states, sums
        return after, gains

    def _compose(self, chars: np.ndarray, at: np.ndarray, size: np.ndarray, before: np.ndarray, after: np.ndarray,
                 gains: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        """Corrects the gains of the spans of long words, which are numbered from ``first`` to ``end``."""
        def key(span: int, state: int) -> tuple[bytes, int]:
            return chars[at[span]:at[span] + size[span]].tobytes(), state
        known = {key(i, int(before[i])): (int(after[i]), int(gains[i])) for a, b in zip(first, end) for i in range(a, b)}
        words = [(int(a), int(b), 0) for a, b in zip(first, end)]
        while words:
            stopped, unread = [], {}
            for span, last, state in words:
                while span < last and (k := key(span, state)) in known:
                    state, gains[span] = known[k]
                    span += 1
                if span < last:
                    stopped.append((span, last, state))
                    unread[k] = span
            again = np.array(list(unread.values()), np.int64)
            states, sums = self._read(chars, np.array([state for _, state in unread], np.int64), at[again], size[again])
            known |= dict(zip(unread, zip(states.tolist(), sums.tolist())))
            words = stopped


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> CountingTransducer:
    return CountingTransducer(model)


def token_count(text: str | Column, model: bytes) -> Column:
    """Tokens of every whole text in a column as a long; null texts have none. ``model`` is a
    serialised sentencepiece model."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_transducer(model).tokens([t or "" for t in texts]))
    return count(text)
