"""Whitening of embeddings along their principal components, from an exact characteristic polynomial.

Vectors are taken as whole numbers, so their scatter matrix is exact however
many rows there are. Spark sums it up and finds its characteristic
polynomial modulo many primes at once, each by a reduction to Hessenberg
form; Chinese remaindering gives the true coefficients. All roots are real,
so sign changes count them exactly and bisection isolates the largest ones,
copies included. Inverse iteration at such a root gives its component.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1024  # of an entry's unit
SHIFT = 100_000  # added to every entry; no covariance depends on it
ROOT_BITS = 192  # to which roots are known, relative to the sum of all roots
DIGITS = 120  # of the arithmetic for components
_LIMB, _PART = 20, 40  # bits of factors and of the sums sent to Spark
_ROWS = 1 << 13  # a product of two limbs summed over so many rows is exact as a double
_LARGEST = 1 << 62


@dataclass
class Whitening:
    """``n`` vectors of ``len(total)`` entries: sums of their entries, and components by falling ``roots``.

    Roots are those of ``n`` squared times the covariance.
    """

    n: int
    total: list[int]
    components: np.ndarray
    roots: np.ndarray
    explained: np.ndarray
    identity_error: float


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, whole numbers without the shift) of the usable vectors of each length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    flat = column.flatten().cast(pa.float64())
    entries = np.asarray(flat.fill_null(np.nan), np.float64)
    first = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        block = entries[first[rows][:, None] + np.arange(length)]
        usable = np.isfinite(block).all(axis=1)
        scaled = np.floor(STEPS * block[usable])
        yield rows[usable], np.clip(scaled, -_LARGEST, _LARGEST).astype(np.int64)


def _products(z: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of the rows of ``z``, as Python integers."""
    total = np.zeros((z.shape[1], z.shape[1]), object)
    for at in range(0, len(z), _ROWS):
        rest, limbs = z[at:at + _ROWS], []
        while np.abs(rest).max() >= 1 << _LIMB:
            limbs.append((rest & ((1 << _LIMB) - 1)).astype(np.float64))
            rest = rest >> _LIMB
        limbs.append(rest.astype(np.float64))
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << (_LIMB * (i + j))
    return total


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the products of (1, vector), summed over a partition and cut into parts that Spark can add."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _vectors(batch.column(0)):
            if len(x):
                z = np.column_stack([np.ones(len(x), np.int64), x])
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + _products(z)
    for length, found in sums.items():
        rest, part = found[np.triu_indices(length + 1)], 0
        while rest.any():
            low = rest & ((1 << _PART) - 1) if np.abs(rest).max() >= 1 << _PART else rest
            size = len(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, length, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                 pa.array(np.full(size, part, np.int32)), pa.array(low.astype(np.int64))], ["length", "entry", "part", "value"])
            rest, part = (rest - low) >> _PART, part + 1


def _products_of(vectors: DataFrame) -> np.ndarray | None:
    """Summed products of (1, vector) over the vectors of the most frequent length (of equally many, the longest)."""
    parts = vectors.mapInArrow(_sum_products, "length int, entry int, part int, value long").groupBy(
        "length", "entry", "part").agg(F.sum("value").alias("value")).collect()
    found: dict[int, dict[int, int]] = {}
    for row in parts:
        entries = found.setdefault(row.length, {})
        entries[row.entry] = entries.get(row.entry, 0) + (row.value << (_PART * row.part))
    if not found:
        return None
    length = max(found, key=lambda size: (found[size][0], size))
    products = np.zeros((length + 1, length + 1), object)
    for (i, j), entry in zip(zip(*np.triu_indices(length + 1)), range((length + 1) * (length + 2) // 2)):
        products[i, j] = products[j, i] = found[length].get(entry, 0)
    return products


def _primes(product_above: int) -> list[int]:
    """Primes below 2**31, from the largest down, until their product exceeds a bound."""
    found, product, candidate = [], 1, (1 << 31) + 1
    while product <= product_above:
        candidate -= 2
        # Strong tests to these bases leave no composite number of this size.
        odd = (candidate - 1) // ((candidate - 1) & (1 - candidate))
        if all(_passes(candidate, odd, base) for base in (2, 3, 5, 7)):
            found.append(candidate)
            product *= candidate
    return found


def _passes(n: int, odd: int, base: int) -> bool:
    power = pow(base, odd, n)
    if power in (1, n - 1):
        return True
    while (odd := odd * 2) < n - 1:
        power = power * power % n
        if power == n - 1:
            return True
    return False


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, constant term first."""
    count, d = len(primes), len(matrix)
    p2, p3 = primes[:, None], primes[:, None, None]
    each = np.arange(count)
    h = np.stack([(matrix % int(p)).astype(np.int64) for p in primes])
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1].copy()
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1].copy()
        inverse = np.array([pow(int(v), int(p) - 2, int(p)) for v, p in zip(h[:, k + 1, k], primes, strict=True)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p2
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None]) % p3
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p3).sum(axis=2)) % p2
    found = np.zeros((count, d + 1, d + 1), np.int64)  # of the leading blocks of each size
    found[:, 0, 0] = 1
    for k in range(1, d + 1):
        found[:, k, 1:] = found[:, k - 1, :-1]
        weight = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            found[:, k] = (found[:, k] - h[:, i, k - 1, None] * weight[:, None] % p2 * found[:, i]) % p2
            if i:
                weight = weight * h[:, i, i - 1] % primes
    return found[:, d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), constant term first, for a positive semidefinite matrix of integers.

    Primes are dealt over Spark's tasks, so wide vectors use the cluster.
    """
    d = len(matrix)
    mean = int(np.trace(matrix)) // d + 1
    primes = _primes(max(math.comb(d, k) * mean**k for k in range(d + 1)))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0))
            for at in range(0, len(values), 16):
                own = values[at:at + 16]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array(list(polynomials_modulo(matrix, own)), pa.list_(pa.int64()))], ["p", "coefficients"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(max(1, min(len(primes) * d // 1000, len(primes))))
    product, sums = math.prod(primes), [0] * (d + 1)
    for row in dealt.mapInArrow(reduce, "p long, coefficients array<long>").collect():
        others = product // row.p
        unit = others * pow(others, -1, row.p)
        # Signs alternate, so the sizes of coefficients are what the remainders give.
        sums = [s + unit * ((-1) ** (d - k) * c % row.p) for k, (s, c) in enumerate(zip(sums, row.coefficients, strict=True))]
    return [(-1) ** (d - k) * (s % product) for k, s in enumerate(sums)]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``; as all roots are real, those are the sign changes of the polynomial moved by ``a``."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for k in range(len(moved) - 2, i - 1, -1):
            moved[k] += a * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots, copies included, each rounded up to a whole number."""
    top = -polynomial[-2]
    known = {0: _roots_above(polynomial, 0), top: 0}
    roots = []
    for j in range(1, min(count, known[0]) + 1):
        low = max(a for a, n in known.items() if n >= j)
        high = min(a for a, n in known.items() if n < j)
        while high - low > 1:
            middle = (low + high) // 2
            if known[low] - known[high] == 1:  # the sign tells on which side a single root lies
                value = 0
                for c in reversed(polynomial):
                    value = value * middle + c
                known[middle] = known[low] if value and (value < 0) == known[low] % 2 else known[high]
            else:
                known[middle] = _roots_above(polynomial, middle)
            low, high = (middle, high) if known[middle] >= j else (low, middle)
        roots.append(high)
    return roots


def _component(matrix: np.ndarray, root: Decimal, apart: list[np.ndarray], seed: int) -> np.ndarray:
    """The unit vector that ``matrix`` minus ``root`` takes to almost nothing, at right angles to those in ``apart``."""
    d = len(matrix)
    upper = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    upper[np.arange(d), np.arange(d)] -= root
    tiny = (abs(root) + 1) * Decimal(10) ** -(DIGITS - 5)
    order, lower = np.arange(d), np.zeros((d, d), object)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(upper[k:, k])))
        for rows in (upper, lower, order):
            rows[[k, pivot]] = rows[[pivot, k]]
        if abs(upper[k, k]) < tiny:
            upper[k, k] = tiny
        lower[k + 1:, k] = upper[k + 1:, k] / upper[k, k]
        upper[k + 1:, k:] -= np.outer(lower[k + 1:, k], upper[k, k:])
    draw = random.Random(seed)
    vector = np.array([Decimal(draw.randrange(1, 1000)) for _ in range(d)], object)
    for _ in range(100):
        before, solved = vector, vector[order].copy()
        for k in range(d):
            solved[k + 1:] -= lower[k + 1:, k] * solved[k]
        for k in range(d - 1, -1, -1):
            solved[k] /= upper[k, k]
            solved[:k] -= upper[:k, k] * solved[k]
        for other in apart:
            solved = solved - other * (other @ solved)
        vector = solved / (solved @ solved).sqrt()
        if min(abs(vector - before).max(), abs(vector + before).max()) < Decimal(10) ** -25:
            break
    return vector


def fit(spark: SparkSession, vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Principal components of the usable vectors in ``vectors`` (one column); None without any.

    There are fewer than ``components`` if the vectors vary in fewer directions.
    """
    products = _products_of(vectors)
    if products is None:
        return None
    n, total = products[0, 0], products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(total, total)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, list(total), np.zeros((len(total), 0)), np.zeros(0), np.zeros(0), 0.0)
    shared = math.gcd(*scatter.ravel().tolist())
    reduced = scatter // shared
    finer = max(0, ROOT_BITS - (trace // shared).bit_length())
    d = len(reduced)
    polynomial = [c << (finer * (d - k)) for k, c in enumerate(characteristic_polynomial(spark, reduced))]
    with localcontext(prec=DIGITS):
        roots = [Decimal(r) / (1 << finer) for r in largest_roots(polynomial, components)]
        found: list[np.ndarray] = []
        for j, root in enumerate(roots):
            found.append(_component(reduced, root, [v for v, r in zip(found, roots) if r == root], j))
        rounded = np.array([[float(v) for v in vector] for vector in found]).T
        scales = [float(root * shared) for root in roots]
        used = np.array([[Decimal(v) for v in row] for row in rounded], object) / np.array([Decimal(s).sqrt() for s in scales], object)
        error = used.T @ np.array([[Decimal(int(v)) for v in row] for row in scatter], object) @ used - np.eye(len(roots), dtype=int)
        explained = np.array([float(root * shared / trace) for root in roots])
        return Whitening(n, list(total), rounded, np.array(scales), explained, float(abs(error).max()))


def whiten(embeddings: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per usable vector and component, with the vector's whitened coordinate.

    Each entry c counts as floor(1024 * c) + 100000. Vectors that are null or
    empty, or that hold a null or non-finite entry, are left out of everything,
    as are those whose length is not the most frequent one. Repeated rows each
    count. If the vectors vary in fewer directions than ``components``, there
    are only so many components; equal vectors, or none at all, give no rows.
    Columns: ``key``, component, n, deviation (null beyond a long's range),
    whitened, explained, identity_error. Other columns are not read.
    """
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    model = fit(embeddings.sparkSession, rows.select("vector"), components)
    kind = embeddings.schema[key].dataType.simpleString()
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.roots):
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", key)
    total = np.array(model.total, object)
    width, count = len(total), len(model.roots)
    projection = model.components / np.sqrt(model.roots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _vectors(batch.column(1)):
                if x.shape[1] != width or not len(x):
                    continue
                largest = int(np.abs(x).max()) * model.n + max(map(abs, model.total))
                exact = np.int64 if width * largest**2 < 1 << 63 else object
                centred = x.astype(exact) * model.n - total.astype(exact)
                deviation = [v if v < 1 << 63 else None for v in (centred * centred).sum(axis=1).tolist()]
                whitened = centred.astype(np.float64) @ projection
                size = len(at) * count
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(at, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                    pa.array(np.full(size, model.n)), pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(at)), count))),
                    pa.array(whitened.ravel()), pa.array(np.tile(model.explained, len(at))),
                    pa.array(np.full(size, model.identity_error))], names)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", key)
