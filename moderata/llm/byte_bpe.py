"""Byte-level BPE encoding and decoding of whole text columns from a file of token ranks.

The vocabulary is written as a sentencepiece BPE model: each byte becomes one character, so a
token is a piece, and a piece scores minus its rank, so the lowest rank merges first. The text is
cut by the split pattern; each part is encoded on its own. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm

#: How texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CACHED = 600_000  # encoded parts a worker keeps; when full it starts again
_AT_ONCE = 200     # texts cut into parts at a time
_IDS_AT_ONCE = 1 << 18  # ids decoded at a time
_BETWEEN = "\u0100"  # not the character of any byte


def read_ranks(path: str) -> bytes:
    """The ranks file as it is: a line per token, base64 and rank."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> list[bytes]:
    """Token bytes by id. Ids have to run from 0 without gaps."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("token ranks must run from 0 without gaps")
    return [tokens[i] for i in range(len(tokens))]


def as_characters(token: bytes) -> str:
    """Each byte as the character with its number; pieces may not hold the character 0."""
    return token.decode("latin-1").replace("\0", "\u0101")


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """The function that cuts a text by a pattern with Unicode classes.

    Python's own ``re`` is several times faster than ``regex`` but lacks these classes, so they are
    written out as ranges for the characters up to U+FFFF. Texts with others take the slower way.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))
    plain = pattern
    for name in (r"\p{L}", r"\p{N}"):
        runs = regex.findall(f"{name}+", every)
        ranges = "".join(f"\\u{ord(r[0]):04x}-\\u{ord(r[-1]):04x}" for r in runs)
        plain = re.sub(r"(\[[^\]]*)?" + re.escape(name),
                       lambda m, r=ranges: m[1] + r if m[1] else f"[{r}]", plain)
    space = "".join(f"\\u{ord(c):04x}" for c in regex.findall(r"\s", every))
    plain = plain.replace(r"[^\s", f"[^{space}").replace(r"\S", f"[^{space}]").replace(r"\s", f"[{space}]")
    fast, full = re.compile(plain).findall, regex.compile(pattern).findall
    return lambda text: (fast if len(text.encode("utf-16-le", "replace")) == 2 * len(text) else full)(text)


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the positions in ``tokens``; one unknown piece follows."""
    model = spm.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-float(rank), type=spm.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=spm.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = spm.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    def __init__(self, ranks: bytes, split: str = SPLIT):
        self.tokens = parse_ranks(ranks)
        self.whole = {token: np.int32(i).tobytes() for i, token in enumerate(self.tokens)}
        self.parts = splitter(split)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(self.tokens))
        self.known: dict[str, bytes] = {}  # ids of a part, packed
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text. A part that is a token itself needs no merging."""
        parts = [self.parts(t) for t in texts]
        if len(self.known) > _CACHED:
            self.known.clear()
        new = list(set().union(*parts).difference(self.known))
        raw = [p.encode("utf-8", "replace") for p in new]
        merged = iter(self._merge([r for r in raw if r not in self.whole]))
        self.known.update((p, self.whole.get(r) or next(merged)) for p, r in zip(new, raw))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32) for text in parts]

    def _merge(self, parts: list[bytes]) -> list[bytes]:
        """Packed ids of each part. One call encodes all; the unknown piece between two parts keeps them apart."""
        if not parts:
            return []
        ids = np.array(self.model.encode(_BETWEEN.join(map(as_characters, parts))), np.int32)
        ends = [*np.flatnonzero(ids == len(self.tokens)).tolist(), len(ids)]
        return [ids[a:b].tobytes() for a, b in zip([0, *(e + 1 for e in ends)], ends)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._spelled(ids[first:first + _IDS_AT_ONCE]) for first in range(0, len(ids), _IDS_AT_ONCE))

    def _spelled(self, ids: np.ndarray) -> bytes:
        """Copies the tokens' bytes out of one array that holds them all."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=2)
def _bpe(ranks: bytes, split: str) -> ByteBpe:
    return ByteBpe(ranks, split)


def _ids(texts: pa.Array, bpe: ByteBpe) -> pa.ListArray:
    flat, ends = [np.empty(0, np.int32)], [0]
    for first in range(0, len(texts), _AT_ONCE):
        for ids in bpe.encode([t.as_py() or "" for t in texts[first:first + _AT_ONCE]]):
            flat.append(ids)
            ends.append(ends[-1] + len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(flat)))


def _bytes(arrays: pa.ListArray, bpe: ByteBpe) -> pa.Array:
    return pa.array([bpe.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in arrays], pa.binary())


def encoded(text: str | Column, ranks: bytes, split: str = SPLIT) -> Column:
    """Token ids of a text column as ``array<int>``; null texts give an empty array."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids(texts, _bpe(ranks, split))
    return encode(text)


def decoded(ids: str | Column, ranks: bytes, split: str = SPLIT) -> Column:
    """The bytes of a column of token ids; null ids give no bytes."""
    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        return _bytes(arrays, _bpe(ranks, split))
    return decode(ids)


def round_trip(text: str | Column, ranks: bytes, split: str = SPLIT) -> Column:
    """``ids`` as ``encoded`` gives them and the ``bytes`` that ``decoded`` makes of them, in one struct. Spark would
    encode every text twice if both functions were nested."""
    @F.arrow_udf("ids array<int>, bytes binary")
    def there_and_back(texts: pa.Array) -> pa.Array:
        bpe = _bpe(ranks, split)
        ids = _ids(texts, bpe)
        return pa.StructArray.from_arrays([ids, _bytes(ids, bpe)], ["ids", "bytes"])
    return there_and_back(text)


def with_token_ids(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """Adds the token ids of every whole text."""
    return docs.withColumn(out, encoded(text, ranks))
