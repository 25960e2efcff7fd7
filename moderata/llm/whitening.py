"""Whitening of embeddings: their main components, uncorrelated and with variance one.

The components are singular vectors of the centred vectors, found without a covariance matrix, so small
variances keep their digits. Tasks reduce their rows to triangular factors by QR, block by block; the factors are
merged in levels. The last one, as wide as a vector is long, is made bidiagonal with Householder reflections.
The differential quotient-difference algorithm with shifts finds its singular values to high relative accuracy,
and twisted factorisations give the vectors that belong to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderata.llm.shared import staged

EPS = np.finfo(float).eps
#: Factors that one task merges at a time.
MERGED = 8


class Components(NamedTuple):
    """The main components of ``n`` vectors, in steps."""
    n: int
    means: np.ndarray
    sums: np.ndarray  # per dimension; they wrap around like a long
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance


# ---- singular values and vectors of one small matrix ------------------------------------------------

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a`` and upper diagonal ``b`` of a bidiagonal matrix B = U' r V, and V."""
    m, n = np.array(r, float), len(r)
    v = np.eye(n)

    def mirror(x):
        """Unit vector whose reflection maps ``x`` on its first axis; None if it lies there."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size and x[1:].any() else None

    for k in range(n):
        if (u := mirror(m[k:, k])) is not None:
            m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k < n - 2 and (u := mirror(m[k, k + 1:])) is not None:
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling, by the dqds algorithm."""
    tiny = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) ** 2 * EPS ** 3 or np.finfo(float).tiny
    out, blocks = [], [(np.maximum(a * a, tiny).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        shift = 0.0
        while q:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS ** 2 * (shifted + q[i])), None)
            if len(q) == 1 or cut == len(e) - 1:
                out.append(shifted + q.pop())
                e = e[:-1]
                shift = 0.0
                continue
            if cut is not None:  # two matrices that do not touch
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
            # A step with too large a shift meets a negative pivot and is tried again with a smaller one.
            while (step := _dqds(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * q[-1] else 0.0
            q, e, low = step
            shifted += shift
            # A little under the smallest value, as the last pivot and its neighbour tell it.
            near = e[-1] * q[-1]
            gap = q[-2] - q[-1]
            shift = max(low / 4, low - 2 * min(near ** 0.5, near / gap if gap > 0 else near ** 0.5))
    return np.sort(out)[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step: the factors for a matrix smaller by ``shift``, and the smallest pivot. None if one is negative."""
    new_q, new_e, d = [], [], q[0] - shift
    low = d
    for below, right in zip(e, q[1:]):
        if d < 0:
            return None
        new_q.append(d + below)
        ratio = right / new_q[-1] if new_q[-1] else 1.0
        new_e.append(below * ratio)
        d = d * ratio - shift
        low = min(low, d)
    return None if d < 0 else ([*new_q, d], new_e, low)


def right_vectors(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, one column each, for some squared singular values of a bidiagonal matrix.

    B'B - s is factorised from the top and from the bottom; where the two meet with the smallest remainder, the
    vector is largest. Vectors of nearly equal values are made orthogonal; if what is left of one does not solve the
    equation, it was found before, and the next best meeting place is taken.
    """
    # Entries below rounding separate blocks, which have their own vectors.
    scale = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) or 1.0
    b = np.where(np.abs(b) <= len(a) * EPS * scale, 0.0, b)
    diag, off, n = a * a + np.append(0.0, b * b), a[:-1] * b, len(a)
    out: list[np.ndarray] = []
    for i, s in enumerate(squares):
        near = [out[j] for j in range(i) if squares[j] - s <= 1e-3 * squares[j]]
        down, up = diag - s, diag - s
        pivot = lambda x: x if abs(x) > EPS ** 2 * scale ** 2 else EPS ** 2 * scale ** 2
        for k in range(1, n):
            down[k] -= off[k - 1] ** 2 / pivot(down[k - 1])
            up[-k - 1] -= off[-k] ** 2 / pivot(up[-k])
        best, least = None, np.inf
        for twist in np.argsort(np.abs(down + up - (diag - s)), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -off[k] * z[k + 1] / pivot(down[k])
            for k in range(twist + 1, n):
                z[k] = -off[k - 1] * z[k - 1] / pivot(up[k])
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z -= other * (other @ z)
                z /= np.linalg.norm(z) or 1.0
            error = np.linalg.norm((diag - s) * z + np.append(off * z[1:], 0.0) + np.append(0.0, off * z[:-1]))
            if error < least and z.any():
                best, least = z, error
            if least <= 8 * n * EPS * scale ** 2:
                break
        out.append(best)
    return np.array(out).T.reshape(n, len(squares))


# ---- the vectors' table -----------------------------------------------------------------------------

def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of some rows, with rows of zeros below if they are few."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def fit(steps: DataFrame, components: int = 8) -> Components | None:
    """Finds the components of a table's ``x`` (array<int>). Those without variance are left out; None if there are
    no others. The driver gets sums and one triangular factor, both of a vector's width."""
    # Position 0 counts the vectors.
    totals = (steps.select(F.posexplode(F.concat(F.array(F.lit(1)), "x")).alias("at", "x")).groupBy("at")
              .agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).orderBy("at").collect())
    if len(totals) < 2:
        return None
    n, *sums = (int(r["sum"]) for r in totals)
    width, means = len(sums), np.array([s / n for s in sums])

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r, task = np.zeros((0, width)), None
        for batch in batches:
            if len(batch):
                task = batch["task"].iat[0]
                r = _triangle(np.vstack([r, _matrix(batch["x"], width) - means]))
        if task is not None:
            yield pd.DataFrame({"task": [task], "r": [r.tobytes()]})

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("task")
        return pd.DataFrame({"task": [key[0]], "r": [_triangle(np.frombuffer(b"".join(rows["r"])).reshape(-1, width)).tobytes()]})

    factor = "task long, r binary"
    factors = staged(steps.select(F.spark_partition_id().alias("task"), "x").mapInPandas(reduced, factor), "factors")
    while factors.count() > 1:
        group = F.floor(F.col("task") / MERGED).alias("group")
        factors = staged(factors.groupBy(group).applyInPandas(merged, factor), "factors")
    a, b, v = bidiagonal(np.frombuffer(factors.first()["r"]).reshape(width, width))
    squares = squared_singular_values(a, b)
    some = squares[:components][squares[:components] > squares[0] * (width * EPS) ** 2]
    if not np.any(a) and not np.any(b):
        return None
    wrapped = np.array([s % 2 ** 64 for s in sums], np.uint64).astype(np.int64)
    return Components(n, means, wrapped, v @ right_vectors(a, b, some), some / n, some / squares.sum())


def whiten(vectors: DataFrame, components: int = 8, steps: int = 1024, vec_id: str = "vec_id",
           embedding: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` along their main components, each with mean zero and variance one.

    Returns, per vector and ``component`` (numbered from 1 by falling variance): vec_id, ``n`` (vectors in all),
    ``deviation`` (sum over dimensions of (n * entry - sum of all entries) squared, exact; null beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (largest difference
    between the whitened rows' covariance and the identity, measured on the rows).

    Entries count in whole ``steps`` to the unit, rounded down, so sums are exact whatever the order of the rows.
    Vectors that are null or hold a null or a non-finite entry are left out; shorter ones count as ending in zeros;
    entries beyond 2^31 steps count as that. Components without variance are left out.
    """
    v = F.col(embedding)
    odd = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    most = float(2 ** 31 - 1)
    x = F.transform(v, lambda c: F.greatest(F.least(F.floor(c.cast("double") * steps).cast("double"), F.lit(most)), F.lit(-most)).cast("int"))
    table = staged(vectors.where(v.isNotNull() & ~F.coalesce(odd, F.lit(True))).select(F.col(vec_id).alias("vec_id"), x.alias("x")), "steps")
    found = fit(table, components)
    if found is None:
        return table.where("false").select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in _RESULT.items()])
    width, along = len(found.means), found.directions / np.sqrt(found.variances)

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(x: pd.Series) -> pd.DataFrame:
        rows = _matrix(x, width)
        # Longs wrap around, so the sum is exact whenever it fits into one.
        deviation = pd.Series(((found.n * rows - found.sums) ** 2).sum(1), dtype="Int64")
        centred = rows - found.means
        deviation[(centred ** 2).sum(1) * float(found.n) ** 2 >= 2.0 ** 63] = pd.NA
        return pd.DataFrame({"deviation": deviation, "whitened": list(centred @ along)})

    rows = staged(table.select("vec_id", projected("x").alias("p")).select("vec_id", "p.*"), "whitened")
    k = len(found.variances)
    products = [F.sum(F.col("whitened")[i] * F.col("whitened")[j]) / found.n - float(i == j) for i in range(k) for j in range(i, k)]
    error = rows.agg(F.array_max(F.array(*[F.abs(p) for p in products]))).first()[0]
    explained = F.array(*[F.lit(float(s)) for s in found.explained])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("i")].alias("explained"), F.lit(float(error)).alias("identity_error")))


_RESULT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
