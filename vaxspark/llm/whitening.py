"""Whiten embeddings by their exact principal components.

Vectors become whole numbers, so the scatter of all of them is an exact
integer matrix that Spark sums up.  Its characteristic polynomial is computed
exactly too: modulo many primes, each by a reduction to Hessenberg form in a
task of its own, and put together by the Chinese remainder theorem.  All its
roots are real, so the signs of its coefficients tell how many lie above any
number, which isolates each variance to as many digits as wanted.  Inverse
iteration then finds the direction that belongs to it.

Rounding can't creep in with the number of vectors, and the order in which
they are added doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm.tables import stored

#: An entry ``c`` becomes ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000

#: Entries beyond this can't be made whole numbers exactly.
LARGEST = 2.0**40

#: Digits of the roots and directions before they are rounded to doubles.
DIGITS = 80
#: Bits after the binary point of a root.
FRACTION = 64

#: Whole numbers up to this are exact as doubles.
_EXACT = 2**53


@dataclass(frozen=True)
class Whitening:
    """What maps a vector onto its components; a column for each in ``directions``."""

    count: int
    sums: list[int]
    variances: list[float]
    shares: list[float]
    directions: np.ndarray


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64) + OFFSET


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them numbers within ``LARGEST``."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))  # NaN counts as the largest
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact integers: doubles add up whole numbers exactly as
    long as the sums are small enough."""
    largest = int(np.abs(x).max(initial=0))
    rows = _EXACT // max(1, largest * largest)
    if rows < 1:
        exact = x.astype(object)
        return exact.T @ exact
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i in range(0, len(x), rows):
        part = x[i : i + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the entries and of their products in one partition.  The
    offset is left out: it doesn't change the scatter and costs digits."""
    total = None
    for batch in batches:
        if len(batch):
            x = whole(np.stack(batch["vector"])) - OFFSET
            extended = _products(np.column_stack([np.ones(len(x), dtype=np.int64), x]))
            total = extended if total is None else total + extended
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})


def scatter(vectors: DataFrame, size: int) -> np.ndarray:
    """Exact sums over ``vectors(vector)``: row and column 0 hold the count
    and the entries' sums, the others the sums of products."""
    parts = vectors.mapInPandas(_partial_sums, "i int, j int, total decimal(38, 0)")
    total = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("total")).collect():  # one row for each pair of entries
        total[i, j] = total[j, i] = int(value)
    return total


def _primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31, so that products of two
    remainders fit in 64 bits."""
    small = np.ones(46342, dtype=bool)
    small[:2] = False
    for p in range(2, 216):
        if small[p]:
            small[p * p :: p] = False
    divisors, found, top = np.flatnonzero(small), [], 2**31
    while len(found) < count:
        numbers = np.arange(top - 1, top - 20_001, -1)
        prime = np.ones(len(numbers), dtype=bool)
        for d in divisors.tolist():
            prime[(numbers[0] % d) :: d] = False
        found += numbers[prime].tolist()
        top -= 20_000
    return found[:count]


def characteristic_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p``, constant first."""
    h, n = matrix % p, len(matrix)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + int(below[0])]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        # Column operations undo the change of basis; the sum is taken in parts that fit.
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((n + 1, n + 1), dtype=np.int64)
    polynomials[0, 0] = 1
    for k in range(1, n + 1):
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        weights, product = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        polynomials[k] = (polynomials[k] - (weights[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)`` of a symmetric integer matrix
    without negative eigenvalues, constant first."""
    n = len(matrix)
    # No coefficient is larger than if all eigenvalues were equal.
    bits = n * math.log2(1 + int(np.trace(matrix)) // n + 1) + 2
    primes = _primes(int(bits // 30.9) + 1)
    remainders = {p: (matrix % p).astype(np.int64) for p in primes}
    rows = [(p, remainders[p].tobytes()) for p in primes]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = (np.frombuffer(m, dtype=np.int64).reshape(n, n) for m in batch["matrix"])
            found = [characteristic_mod(m, p).tolist() for m, p in zip(matrices, batch["p"].tolist())]
            yield pd.DataFrame({"p": batch["p"], "coefficients": found})

    tasks = spark.createDataFrame(rows, "p bigint, matrix binary").repartition(spark.sparkContext.defaultParallelism)
    solved = tasks.mapInPandas(solve, "p bigint, coefficients array<bigint>").collect()
    product = math.prod(primes)
    total = [0] * (n + 1)
    for p, coefficients in solved:
        others = product // p
        unit = others * pow(others % p, -1, p)
        total = [t + unit * c for t, c in zip(total, coefficients)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than ``x``, if all are real: the changes of
    sign among the coefficients around ``x`` (Descartes)."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots, each as often as it occurs, to ``FRACTION``
    bits after the point.  None may be negative."""
    n = len(polynomial) - 1
    finer = [c << (FRACTION * (n - k)) for k, c in enumerate(polynomial)]
    top = -finer[n - 1] + 1  # the sum of all roots
    known = {0: roots_above(finer, 0), top: 0}
    roots = []
    for wanted in range(1, min(count, n) + 1):
        low = max(x for x, above in known.items() if above >= wanted or x == 0)
        high = min(x for x, above in known.items() if above < wanted or x == top)
        while high - low > 1 and known[0] >= wanted:
            middle = (low + high) // 2
            known[middle] = roots_above(finer, middle)
            low, high = (middle, high) if known[middle] >= wanted else (low, middle)
        roots.append(Decimal(high if known[0] >= wanted else 0) / (1 << FRACTION))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination in decimals; a pivot of zero becomes a tiny one."""
    a, n = np.column_stack([matrix, right]), len(matrix)
    tiny = max(abs(v) for v in matrix.flat) * Decimal(10) ** -(DIGITS - 10) or Decimal(1)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        if k + 1 < n:
            a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, n].copy()
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - (a[k, k + 1 : n] @ x[k + 1 :] if k + 1 < n else 0)) / a[k, k]
    return x


def directions(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each of the given eigenvalues, as columns, at
    right angles to each other also where eigenvalues are equal."""
    n, found = len(matrix), []
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
    for number, root in enumerate(roots):
        shifted = exact.copy()
        shifted[np.diag_indices(n)] -= root
        vector = np.array([Decimal(1) / (1 + (i * (number + 2) + number) % (n + 3)) for i in range(n)], dtype=object)
        for _ in range(2):
            vector = _solve(shifted, vector)
            for _ in range(2):
                vector = vector / (vector @ vector).sqrt()
                for other in found:
                    vector = vector - other * (vector @ other)
            vector = vector / (vector @ vector).sqrt()
        found.append(vector)
    return np.array(found, dtype=object).reshape(len(found), n).T


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The ``components`` directions in which ``vectors(vector)`` vary most;
    fewer if they don't vary in that many.  None without vectors.  All must
    be ``usable`` and of one length."""
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return None
    sums = scatter(vectors, size)
    count, totals = sums[0, 0], sums[0, 1:]
    matrix = count * sums[1:, 1:] - np.outer(totals, totals)  # the covariance times count squared
    trace = int(np.trace(matrix))
    with localcontext() as context:
        context.prec = DIGITS
        roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
        roots = [root for root in roots if root > Decimal(1) / 2**32]
        found = directions(matrix, roots).astype(np.float64) if roots else np.zeros((len(matrix), 0))
        variances = [float(root / (count * count)) for root in roots]
        shares = [float(root / trace) for root in roots]
    return Whitening(count, [int(t) + count * OFFSET for t in totals], variances, shares, found)


def transform(vector: Column, fitted: Whitening) -> Column:
    """``(deviation, whitened)`` of each vector: the exact squared distance
    from the mean, times the count squared (null if it doesn't fit in 64
    bits), and its components, each with a variance of 1 over the vectors
    that were fitted."""
    count, sums = fitted.count, np.array(fitted.sums, dtype=object)
    means = np.array([s // count for s in fitted.sums], dtype=np.int64)
    rests = np.array([(s % count) / count for s in fitted.sums])
    scaled = fitted.directions / np.sqrt(fitted.variances)

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = whole(np.stack(vectors))
        largest = int(np.abs(x - means).max()) + 1
        if (count * largest) ** 2 * x.shape[1] < 2**63 and count * (int(np.abs(x).max()) + 1) < 2**63:
            deviation = ((count * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        else:
            exact = ((count * x.astype(object) - sums) ** 2).sum(axis=1)
            deviation = [d if d < 2**63 else None for d in exact]
        return pd.DataFrame({
            "deviation": pd.Series(deviation, dtype="Int64"), "whitened": list(((x - means) - rests) @ scaled)
        })

    return whitened(vector)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened(whitened)``
    and the identity; 0 without components."""
    parts = [F.col("whitened")[i] for i in range(components)]
    covariances = [F.covar_pop(parts[i], parts[j]).alias(f"c{i}_{j}") for i in range(components) for j in range(i + 1)]
    if not covariances:
        return 0.0
    found = iter(whitened.agg(*covariances).first())
    return max(abs(next(found) - (i == j)) for i in range(components) for j in range(i + 1))


def whiten(embeddings: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A row for each vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors fitted), ``deviation`` and
    ``whitened`` (see ``transform``), ``explained`` (the component's share of
    all variance) and ``identity_error`` (see there).

    Left out are null and empty vectors, those with an entry that is null,
    not a number or beyond ``LARGEST``, and those of another length than most.
    A component without variance can't be whitened and has no rows, so equal
    vectors or a single one give none.  Repeated rows all count.  Other
    columns are ignored.
    """
    given = embeddings.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector")).where(usable(F.col("vector")))
    size = F.size("vector")
    most = given.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = given.where(size == (most["size"] if most else 0))
    fitted = fit(rows.select("vector"), components)
    if fitted is None:
        fitted = Whitening(0, [], [], [], np.zeros((0, 0)))
        told = rows.select("vec_id", F.lit(None).cast("bigint").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        told = stored(rows.select("vec_id", transform(F.col("vector"), fitted).alias("t")).select("vec_id", "t.*"), "whitened")
    error = identity_error(told, len(fitted.shares))
    shares = F.array(*(F.lit(share) for share in fitted.shares)).cast("array<double>")
    return told.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", shares.alias("explained"))).alias("i", "c")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fitted.count).cast("bigint").alias("n"), "deviation",
        "c.whitened", "c.explained", F.lit(error).alias("identity_error"),
    )
