"""Whitened principal components of embedding vectors, from exact integer statistics.

Vector entries are put on an integer grid, so the scatter matrix of any number of vectors is
an exact integer matrix that tasks can sum in any order.  Its characteristic polynomial is
found exactly as well: modulo many primes by reduction to Hessenberg form, then joined by the
Chinese remainder theorem.  All roots of that polynomial are real, so the sign changes of its
shifted coefficients count the roots above any number, which isolates each eigenvalue to as
many digits as wanted.  One step of inverse iteration in fixed-point integers then gives the
eigenvectors.  Work beyond the passes over the vectors depends on their dimension only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import groupby
from math import comb, isqrt, log2, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRID = 64
ORIGIN = 1_000_000
#: Vectors with an entry of this size or more are left out like non-finite ones.
LARGEST = 2.0**40


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers that fit the grid."""
    return (F.size(vector) > 0) & F.forall(vector, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))


def _on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): usable vectors as integers, without the constant ``ORIGIN``, which no result depends on."""
    grid = F.transform("embedding", lambda v: F.floor(v.cast("double") * GRID))
    return vectors.where(usable(F.col("embedding"))).select("vec_id", grid.alias("x"))


def _exact_product(x: np.ndarray) -> np.ndarray:
    """x.T @ x without rounding, as Python integers."""
    largest = max(int(np.abs(x).max()), 1)
    rows = 2**53 // largest**2
    if rows < 1:
        big = x.astype(object)
        return big.T @ big
    parts = (x[i : i + rows].astype(float) for i in range(0, len(x), rows))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


@dataclass(frozen=True)
class Scatter:
    """Count, per-dimension sums and n * sum(x x') - S S' of integer vectors."""

    n: int
    sums: list[int]
    matrix: np.ndarray


def exact_scatter(vectors: DataFrame) -> Scatter | None:
    """The scatter of all vectors of the most frequent length (the longer one in a tie)."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in batch["x"].groupby(batch["x"].str.len()):
                # A leading 1 adds the count and the sums to the products.
                x = np.column_stack([np.ones(len(rows), np.int64), np.stack(rows.to_numpy())])
                totals[size] = totals.get(size, 0) + _exact_product(x)
        for size, total in totals.items():
            i, j = np.triu_indices(size + 1)
            yield pd.DataFrame({"size": size, "i": i, "j": j, "total": [Decimal(int(t)) for t in total[i, j]]})

    cells = _on_grid(vectors).select("x").mapInPandas(work, "size int, i int, j int, total decimal(38,0)")
    rows = cells.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    counts = {r["size"]: r["total"] for r in rows.where("i = 0 and j = 0").collect()}
    if not counts:
        return None
    size = max(counts, key=lambda s: (counts[s], s))
    products = np.zeros((size + 1, size + 1), object)
    for r in rows.where(F.col("size") == size).collect():  # the square of the dimension, whatever the row count
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["total"])
    n, sums = products[0, 0], products[0, 1:]
    return Scatter(n, list(sums), n * products[1:, 1:] - np.outer(sums, sums))


def _primes() -> Iterator[int]:
    """Primes below 2**31, from the largest down."""
    for p in range(2**31 - 1, 2, -2):
        if all(pow(a, p - 1, p) == 1 for a in (2, 3, 5, 7)) and all(p % d for d in range(3, isqrt(p) + 1, 2)):
            yield p


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t I - matrix) modulo a prime below 2**31, from the constant term up."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = k + int(below[0])
        h[[k, swap]] = h[[swap, k]]
        h[:, [k, swap]] = h[:, [swap, k]]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    # Row k: the polynomial of the leading k x k block.
    polys = np.zeros((size + 1, size + 1), np.int64)
    polys[0, 0] = 1
    for k in range(1, size + 1):
        polys[k, 1:] = polys[k - 1, :-1]
        path = 1
        for i in range(k - 1, -1, -1):
            polys[k] = (polys[k] - int(h[i, k - 1]) * path % p * polys[i]) % p
            path = path * int(h[i, i - 1]) % p if i else 0
    return polys[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t I - matrix), constant term first, for a positive semidefinite integer matrix.

    Each prime is one row of a Spark job, so wide matrices use the whole cluster.
    """
    size = len(matrix)
    mean = max(int(np.trace(matrix)), 1) / size
    # The k-th coefficient is at most comb(size, k) * mean**k.
    bits = max(log2(comb(size, k)) + k * log2(mean) for k in range(size + 1)) + 2
    primes = [p for p, _ in zip(_primes(), range(int(bits / 30.9) + 2))]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(residues=[polynomial_modulo(matrix, p) for p in batch["p"].tolist()])

    parts = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(parts)
    found = rows.mapInPandas(work, "p long, residues array<long>").collect()
    modulus = prod(primes)
    total = np.zeros(size + 1, object)
    for p, residues in found:
        rest = modulus // p
        total += np.array(residues, object) * (rest * pow(rest, -1, p))
    return [int(c) - modulus if c > modulus // 2 else int(c) for c in total % modulus]


def _roots_above(coefficients: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``a``, by Descartes' rule."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += a * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, digits: int = 60) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling and repeated by multiplicity, as integers over 2**bits.

    Roots are rounded up to the grid of 2**-bits, which is fine enough to give each at least
    ``digits`` binary digits.  Fewer are returned if fewer roots are positive.
    """
    count = min(count, _roots_above(coefficients, 0))
    size = len(coefficients) - 1
    bits = 64
    while True:
        scaled = [c << (bits * (size - k)) for k, c in enumerate(coefficients)]
        top = 1 << max(abs(scaled[-2]).bit_length(), 1)
        found: list[int] = []
        # Intervals (low, high] with the number of roots above each end, the highest interval last.
        open_ends = [(0, top, _roots_above(scaled, 0), 0)]
        while open_ends and len(found) < count:
            low, high, above_low, above_high = open_ends.pop()
            inside = above_low - above_high
            if not inside:
                continue
            if high - low == 1:
                found += [high] * inside
            elif inside == 1:
                found.append(_refined(scaled, low, high))
            else:
                middle = (low + high) // 2
                above = _roots_above(scaled, middle)
                open_ends += [(low, middle, above_low, above), (middle, high, above, above_high)]
        if not found or found[count - 1].bit_length() >= digits:
            return found[:count], bits
        bits *= 2


def _refined(coefficients: list[int], low: int, high: int) -> int:
    """The only root in (low, high], rounded up, by halving on the polynomial's sign."""

    def value(x: int) -> int:
        total = 0
        for c in reversed(coefficients):
            total = total * x + c
        return total

    end = value(high)
    if end == 0:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        at = value(middle)
        if at == 0:
            return middle
        if (at > 0) == (end > 0):
            high = middle
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, root: int, bits: int, count: int) -> np.ndarray:
    """``count`` orthonormal columns that span the eigenspace of the root ``root / 2**bits``.

    One step of inverse iteration from random vectors.  The root's error is so small against
    the distance of the next one that a step leaves nothing else above double precision.
    """
    size = len(matrix)
    guard = 64
    shifted = (matrix << (bits + guard)) - np.diag(np.array([root << guard] * size, object))
    start = np.random.default_rng(size).integers(1, 2**30, (size, count)).astype(object)
    scale = int(max(abs(v) for v in shifted.ravel())).bit_length() + 128
    a = np.concatenate([shifted, start << scale], axis=1)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1 :, k:] -= a[k + 1 :, k : k + 1] * a[k : k + 1, k:] // a[k, k]
    solution = np.zeros((size, count), object)
    for k in range(size - 1, -1, -1):
        rest = (a[k, k + 1 : size, None] * solution[k + 1 :]).sum(axis=0)
        solution[k] = (a[k, size:] - rest) // a[k, k]
    largest = [max(abs(v) for v in column) for column in solution.T]
    columns = np.array([[v / m for v in column] for column, m in zip(solution.T, largest)]).T
    basis = np.linalg.qr(columns)[0]
    return basis * np.sign(basis[np.abs(basis).argmax(axis=0), range(count)])


def _components(spark: SparkSession, scatter: Scatter, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the scatter matrix, falling, and their unit vectors as columns."""
    roots, bits = largest_roots(characteristic_polynomial(spark, scatter.matrix), count)
    if not roots:
        return np.empty(0), np.empty((len(scatter.sums), 0))
    distinct = [(i, str(root), len(list(same))) for i, (root, same) in enumerate(groupby(roots))]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [null_vectors(scatter.matrix, int(r), bits, n) for r, n in zip(batch["root"], batch["n"].tolist())]
            yield pd.DataFrame({"i": batch["i"], "vectors": [v.T.ravel() for v in found]})

    parts = min(len(distinct), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame(distinct, "i int, root string, n int").repartition(parts)
    found = sorted(rows.mapInPandas(work, "i int, vectors array<double>").collect())
    vectors = np.concatenate([np.array(v).reshape(-1, len(scatter.sums)) for _, v in found]).T
    return np.array([r / 2**bits for r in roots]), vectors


def whitened_components(vectors: DataFrame, count: int = 32) -> DataFrame:
    """One row for each usable vector and component: its whitened coordinate and statistics.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are left out.  Returned are

    - vec_id, and component from 1 by falling variance, up to ``count``
    - n: how many vectors the statistics cover
    - deviation: sum over dimensions of (n * x - S)**2, exact, for grid values x with sums S
    - whitened: the centred vector's projection on the component, over its standard deviation
    - explained: the component's share of the total variance
    - identity_error: the largest entry, in size, of the whitened covariance minus the identity

    Null and empty vectors are left out, and so are those with null, non-finite or huge
    (``LARGEST``) entries, or with another length than most.  Components without variance
    cannot be whitened and are left out, so equal vectors or a single one give no rows, as
    does an empty table.  Repeated rows count as often as they occur, also for a null vec_id.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"
    scatter = exact_scatter(vectors)
    variances, basis = _components(spark, scatter, count) if scatter else (np.empty(0), np.empty((0, 0)))
    if not len(variances):
        n, error, shares, rows = 0, 0.0, [0.0], spark.createDataFrame([], schema)
    else:
        n, sums, size = scatter.n, scatter.sums, len(scatter.sums)
        mean = np.array([s / n for s in sums])
        # The scatter matrix is n**2 times the covariance.
        scaled = basis * (n / np.sqrt(variances))
        shares = (variances / int(np.trace(scatter.matrix))).tolist()

        def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch = batch[batch["x"].str.len() == size]
                if len(batch):
                    x = np.stack(batch["x"].to_numpy())
                    fits = size * (n * int(np.abs(x).max()) + max(map(abs, sums))) ** 2 < 2**63
                    exact = x if fits else x.astype(object)
                    off = ((n * exact - np.array(sums, exact.dtype)) ** 2).sum(axis=1)
                    yield pd.DataFrame(
                        {
                            "vec_id": batch["vec_id"].to_numpy(),
                            "deviation": [Decimal(int(d)) for d in off],
                            "whitened": list((x - mean) @ scaled),
                        }
                    )

        rows = _on_grid(vectors).mapInPandas(whiten, schema)
        error = _identity_error(rows, n, len(variances))
    share = F.element_at(F.array(*[F.lit(s) for s in shares]), F.col("component"))
    return (
        rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .withColumn("component", F.col("place") + 1)
        .select(
            "vec_id",
            "component",
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            share.alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def _identity_error(rows: DataFrame, n: int, size: int) -> float:
    """How far the covariance of the whitened vectors, whose means are zero, is from the identity."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            w = np.stack(batch["whitened"].to_numpy())
            total += w.T @ w
        yield pd.DataFrame({"cell": np.arange(size * size), "total": total.ravel()})

    cells = rows.select("whitened").mapInPandas(work, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    gap = F.abs(F.col("total") / n - F.when(F.col("cell") % (size + 1) == 0, 1.0).otherwise(0.0))
    return cells.agg(F.max(gap)).first()[0]
