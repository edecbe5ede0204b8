"""Whitening embeddings along their principal components, found without rounding.

Entries are taken in steps of 1/256, so the scatter of all vectors is a matrix of
integers.  Its characteristic polynomial is computed modulo many primes (reduction to
Hessenberg form), one prime per row of a Spark table, and put together by the Chinese
remainder theorem.  Bisection on the polynomial isolates the largest eigenvalues to
any precision, also where several are equal, and inverse iteration in fixed-point
numbers finds their eigenvectors.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, islice
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.sources.tables import read_table

STEPS_PER_UNIT = 256
#: Binary digits after the point of eigenvalues, and of the numbers that inverse iteration uses.
ROOT_BITS = 64
SOLVER_BITS = 256
#: Products of numbers below 2**19 add up exactly in doubles over this many rows.
ROWS_PER_PRODUCT = 1 << 14


class Whitening(NamedTuple):
    """``n`` distinct vectors, their sums per dimension, and the components in columns, divided by their deviation."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def usable_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and whole-number vectors ``x`` of the rows without missing or infinite entries."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    steps = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    return embeddings.where(F.col(vector_col).isNotNull() & finite).select(id_col, steps.alias("x"))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest one."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), max(width, lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), ROWS_PER_PRODUCT):
        rest, digits = rows[at:at + ROWS_PER_PRODUCT], []
        while rest.any():
            low = ((rest + (1 << 19)) & 0xFFFFF) - (1 << 19)
            digits.append(low.astype(np.float64))
            rest = (rest - low) >> 20
        for i, left in enumerate(digits):
            for j, right in enumerate(digits):
                total += (left.T @ right).astype(np.int64).astype(object) << 20 * (i + j)
    return total


def moments(vectors: DataFrame) -> np.ndarray:
    """Sums of products of the entries of the distinct vectors ``x``, each with a leading 1.

    The number of vectors is therefore at (0, 0) and the sums of the entries are in
    the first row.  Every task sends one matrix, whatever the number of its rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            rows = _matrix(batch.column(0))
            part = exact_products(np.column_stack([np.ones(len(rows), np.int64), rows]))
            small, large = sorted((total, part), key=len)
            large[:len(small), :len(small)] += small
            total = large
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                               pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "total"])

    parts = vectors.select("x").distinct().mapInArrow(add, "i int, j int, total decimal(38,0)")
    sums = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    result = np.zeros((1 + max((r["j"] for r in sums), default=0),) * 2, object)
    for r in sums:
        result[r["i"], r["j"]] = result[r["j"], r["i"]] = int(r["total"])
    return result


def _primes() -> Iterator[int]:
    """Primes from 2**31 downwards; the bases settle every number of that size."""
    for n in count((1 << 31) - 1, -2):
        odd = (n - 1) >> (twos := ((n - 1) & -(n - 1)).bit_length() - 1)
        if all(pow(a, odd, n) == 1 or any(pow(a, odd << i, n) == n - 1 for i in range(twos)) for a in (2, 3, 5, 7)):
            yield n


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Characteristic polynomial of a matrix modulo a prime below 2**31, constant term first."""
    a = (matrix % prime).astype(np.int64)
    size = len(a)
    for k in range(size - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        swap, kept = [k + 1, k + 1 + below[0]], [k + 1 + below[0], k + 1]
        a[swap] = a[kept]
        a[:, swap] = a[:, kept]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1]) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        chain, weights = 1, np.zeros((k + 1, 1), np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * chain % prime
            chain = chain * int(a[i, i - 1]) % prime if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights * leading[:k + 1] % prime).sum(axis=0)) % prime
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Characteristic polynomial of a whole-number scatter matrix, constant term first.

    No eigenvalue is negative, so no coefficient exceeds (1 + trace / size) ** size.
    """
    size = len(scatter)
    bits = size * log2(1 + Fraction(int(np.trace(scatter)), size)) + 2
    primes = list(islice(_primes(), int(bits / 30.9) + 1))

    def reduce(numbers: pa.Array) -> pa.Array:
        return pa.array([polynomial_modulo(scatter, prime) for prime in numbers.to_pylist()], pa.list_(pa.int64()))

    reduce.__annotations__ = {"numbers": pa.Array, "return": pa.Array}
    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").select(
        "prime", F.arrow_udf(reduce, "array<bigint>")("prime").alias("residues")).collect()
    product = 1
    for prime in primes:
        product *= prime
    coefficients = [0] * (size + 1)
    for r in rows:
        others = product // r["prime"]
        unit = others * pow(others, -1, r["prime"])
        coefficients = [c + unit * residue for c, residue in zip(coefficients, r["residues"])]
    return [(c + product // 2) % product - product // 2 for c in coefficients]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, equal ones counted apart, if all roots are real.

    With the variable moved by ``bound``, that is the number of sign changes (Descartes).
    """
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += bound * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], trace: int, number: int) -> list[int]:
    """The largest positive roots in falling order, times 2**ROOT_BITS, each as the last whole number below it."""
    degree = len(polynomial) - 1
    positive = degree - next(i for i, c in enumerate(polynomial) if c)
    fine = [c << ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]
    roots: list[int] = []
    for rank in range(1, min(number, positive) + 1):
        low, high = 0, roots[-1] + 1 if roots else (trace << ROOT_BITS) + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= rank else (low, middle)
        roots.append(low)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system in fixed-point numbers."""
    a = np.column_stack([matrix, right])
    size = len(a)
    for k in range(size):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1:, k] << SOLVER_BITS) // a[k, k]
        a[k + 1:, k:] -= (factors[:, None] * a[k, k:]) >> SOLVER_BITS
    solution = a[:, -1].copy()
    for k in range(size - 1, -1, -1):
        rest = solution[k] - (int(a[k, k + 1:-1] @ solution[k + 1:]) >> SOLVER_BITS)
        solution[k] = (rest << SOLVER_BITS) // a[k, k]
    return solution


def eigenvectors(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors in columns; those of equal eigenvalues are at right angles."""
    rng = random.Random(1)
    found: list[np.ndarray] = []
    for root in roots:
        shifted = scatter << SOLVER_BITS
        shifted[np.diag_indices(len(shifted))] -= root << (SOLVER_BITS - ROOT_BITS)
        vector = np.array([rng.getrandbits(SOLVER_BITS) for _ in scatter], object)
        for _ in range(3):
            vector = _solve(shifted, vector)
            for other in found:
                vector = vector - other * int(vector @ other) // int(other @ other)
            vector = (vector << SOLVER_BITS) // max(abs(vector))
        found.append(vector)
    columns = np.array([[float(Fraction(int(entry), 1 << SOLVER_BITS)) for entry in vector] for vector in found])
    return (columns / np.linalg.norm(columns, axis=1, keepdims=True)).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Principal components of the distinct vectors ``x``, or None if these do not vary.

    Components without variance are left out, so there can be fewer than asked for.
    Only sums of products reach the driver: their number depends on the dimensions.
    """
    products = moments(vectors)
    n, sums = int(products[0, 0]), products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)  # n squared times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return None
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), trace, components)
    variances = [float(Fraction(root, n * n << ROOT_BITS)) for root in roots]
    weights = eigenvectors(scatter, roots) / np.sqrt(variances)
    covariance = np.vectorize(lambda entry: float(Fraction(int(entry), n * n)), otypes=[float])(scatter)
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(roots))).max()
    return Whitening(n, sums.tolist(), weights, [float(Fraction(root, trace << ROOT_BITS)) for root in roots], float(error))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """One row per vector and principal component: the vector's whitened coordinate.

    Rows whose vector is null or holds null or non-finite entries are left out.  The
    other entries are rounded down to steps of 1/256; they may be up to 2**50 in size.
    Copies of a vector count once in the fit and are all returned; null ids stay null.
    Shorter vectors count as ending in zeros.  Components without variance are not
    returned, so tables that are empty or hold one vector only give no rows.

    Besides ``component`` (from 1, by falling variance) and ``whitened`` there are
    ``n`` (vectors in the fit), ``deviation`` (squared distance from the mean times n
    squared, exact; null beyond 38 digits), ``explained`` (share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).
    """
    vectors = usable_vectors(embeddings, id_col, vector_col)
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width, kept = fit.weights.shape
    sums = np.array(fit.sums, object)
    mean = np.array([float(Fraction(total, fit.n)) for total in fit.sums])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            largest = fit.n * int(np.abs(x).max(initial=0)) + max(abs(sums))
            kind = np.int64 if width * largest**2 < 1 << 63 else object
            apart = fit.n * x.astype(kind) - sums.astype(kind)
            squares = [int(d) if d < 10**38 else None for d in (apart * apart).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), kept)
            number = np.tile(np.arange(kept), len(x))
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(number + 1, pa.int32()), pa.array(np.full(len(each), fit.n)),
                pa.array(squares, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(((x - mean) @ fit.weights).ravel()),
                pa.array(np.array(fit.explained)[number]), pa.array(np.full(len(each), fit.identity_error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The four main whitened coordinates of every embedding; deviations too large for a bigint are null."""
    found = whiten(read_table(spark, base, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
