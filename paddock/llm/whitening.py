"""Embedding whitening by the exact characteristic polynomial of the scatter matrix.

Entries are first rounded down to whole 64ths, so sums of products over all
vectors are whole numbers and don't depend on the order of summation. With n
distinct vectors y, the scatter n * sum(y y') - sum(y) sum(y)' is n**2 times
their covariance, without any rounding.

Its characteristic polynomial is computed modulo many primes, in parallel
tasks, and put together by the Chinese remainder theorem. All roots are real,
so the sign changes of the polynomial's coefficients, once it is shifted by a,
count the roots above a; halving intervals by that count isolates every root.
The vector of a root comes from inverse iteration on the nearly singular
matrix, in decimals of so many digits that close roots don't blur it.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import materialize

GRID = 64
LIMB = 10**18
#: Bits to which roots are isolated relative to their size, and decimal digits of the vectors' arithmetic.
ROOT_BITS = 160
DIGITS = 70


def usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows with ``grid``, the vector in whole 64ths, without vectors that hold NULL or non-finite entries or nothing."""
    numbers = F.col(vector_column).cast("array<double>")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.where(F.size(vector_column) > 0).where(F.forall(numbers, finite)).withColumn(
        "grid", F.transform(numbers, lambda c: F.floor(c * GRID)))


def grid_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def exact(rows: np.ndarray, factor: int = 1) -> np.ndarray:
    """The rows as 64-bit integers if sums of their products, times ``factor``, fit; else as Python's integers."""
    most = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    return rows if most * most * factor < 2**62 else rows.astype(object)


def exact_scatter(fit: DataFrame, width: int) -> tuple[int, list[int], list[list[int]]]:
    """Number, sum, and scatter (n * sum of products - product of sums) of distinct vectors."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            rows = np.concatenate([np.ones((batch.num_rows, 1), np.int64), grid_of(batch.column(0), width)], axis=1)
            rows = exact(rows, batch.num_rows)
            total += (rows.T @ rows).astype(object)
        i, j = np.triu_indices(width + 1)
        # In two parts, because a sum can have more than 38 digits.
        parts = [pa.array([Decimal(int(x)) for x in part], pa.decimal128(38, 0)) for part in (total[i, j] // LIMB, total[i, j] % LIMB)]
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *parts], names=["i", "j", "high", "low"])

    sums = fit.select("grid").mapInArrow(add, "i bigint, j bigint, high decimal(38,0), low decimal(38,0)")
    table = np.zeros((width + 1, width + 1), object)
    for i, j, high, low in sums.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        table[i, j] = table[j, i] = int(high) * LIMB + int(low)
    n, sum_of = table[0, 0], table[0, 1:]
    return n, list(sum_of), (n * table[1:, 1:] - np.outer(sum_of, sum_of)).tolist()


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of det(x - matrix) modulo a prime below 2**31."""
    h, d = matrix.copy(), len(matrix)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((d + 1, d + 1), np.int64)
    minors[0, 0] = 1
    for k in range(d):
        grown = np.append(0, minors[k, :-1])
        # Column k meets each smaller minor through the product of the subdiagonal entries between them.
        scale, through = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            scale[i] = int(h[i, k]) * through % p
            through = through * int(h[i, i - 1]) % p if i else 0
        minors[k + 1] = (grown - (scale[:, None] * minors[:k + 1] % p).sum(axis=0)) % p
    return minors[d]


def is_prime(n: int) -> bool:
    """Exact for odd numbers below 3.2 billion."""
    odd = (n - 1) // ((n - 1) & -(n - 1))
    def passes(base: int) -> bool:
        x, left = pow(base, odd, n), odd
        if x == 1:
            return True
        while x != n - 1 and left < n - 1:
            x, left = x * x % n, left * 2
        return x == n - 1 and left < n - 1
    return all(passes(base) for base in (2, 3, 5, 7))


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients, lowest first, of det(x - matrix), for a whole-number matrix without negative roots."""
    d = len(matrix)
    # No coefficient exceeds that of (x + trace)**d.
    bound, primes, product, candidate = 2 * (1 + sum(matrix[i][i] for i in range(d))) ** d, [], 1, 2**31 - 1
    while product <= bound:
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2

    def reduce_each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                remainders = polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64), p)
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([remainders.tolist()])], names=["p", "remainders"])

    table = spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    total = [0] * (d + 1)
    for p, remainders in table.mapInArrow(reduce_each, "p bigint, remainders array<bigint>").collect():
        others = product // p
        unit = others * pow(others, -1, p)
        total = [t + unit * r for t, r in zip(total, remainders)]
    signed = lambda x: x - product if 2 * x > product else x
    return [signed(t % product) for t in total]


def roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many of the real roots lie above numerator / 2**bits."""
    d = len(polynomial) - 1
    # Scaled so that the point becomes 1, then shifted by 1.
    shifted = [c * numerator**i << bits * (d - i) for i, c in enumerate(polynomial)] if numerator else list(polynomial)
    if numerator:
        for i in range(d):
            for j in range(d - 1, i - 1, -1):
                shifted[j] += shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int, bound: int) -> list[tuple[Decimal, int]]:
    """Up to ``most`` positive roots with their multiplicities, largest first.

    Roots that agree in their first ``ROOT_BITS`` bits count as one.
    """
    found, waiting, count = [], [(0, bound, 0, roots_above(polynomial, 0, 0), 0)], 0
    while waiting and count < most:
        # Between low and high (in units of 2**-bits) lie the roots from number ``above`` to number ``upto``.
        low, high, bits, upto, above = waiting.pop()
        if upto == above:
            continue
        if low and high - low == 1 and low.bit_length() > ROOT_BITS:
            with decimal.localcontext(prec=DIGITS):
                found.append((Decimal(2 * low + 1) / Decimal(2 ** (bits + 1)), upto - above))
            count += upto - above
            continue
        if high - low == 1:
            low, high, bits = low * 2, high * 2, bits + 1
        middle = (low + high) // 2
        inside = roots_above(polynomial, middle, bits)
        waiting += [(low, middle, bits, upto, inside), (middle, high, bits, inside, above)]
    return found


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> list[np.ndarray]:
    """Orthogonal unit vectors that matrix - root maps to almost nothing, by inverse iteration from seeded starts."""
    d = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        rows = matrix - root * np.array([[Decimal(int(i == j)) for j in range(d)] for i in range(d)], object)
        random = np.random.default_rng(17)
        sides = np.array([[Decimal(int(x)) for x in row] for row in random.integers(1, 1000, (d, count))], object)
        vectors: list[np.ndarray] = []
        for _ in range(2):
            work = np.concatenate([rows, sides], axis=1)
            for k in range(d):
                pivot = max(range(k, d), key=lambda i: abs(work[i, k]))
                work[[k, pivot]] = work[[pivot, k]]
                # An exact zero pivot would stand for the root itself.
                work[k, k] = work[k, k] or root.scaleb(-DIGITS)
                work[k + 1:, k:] -= np.outer(work[k + 1:, k] / work[k, k], work[k, k:])
            for k in range(d - 1, -1, -1):
                work[k, d:] = (work[k, d:] - work[k, k + 1:d] @ work[k + 1:, d:]) / work[k, k]
            vectors = []
            for column in work[:, d:].T:
                for _ in range(2):
                    column = column / (column @ column).sqrt()
                    for other in vectors:
                        column = column - other * (column @ other)
                vectors.append(column / (column @ column).sqrt())
            sides = np.array(vectors, object).T
        return vectors


def components_of(spark: SparkSession, n: int, scatter: list[list[int]], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` components by falling variance: their vectors (columns) over the deviation, and shares of all variance."""
    trace = sum(row[i] for i, row in enumerate(scatter))
    if not trace:
        return np.zeros((len(scatter), 0)), np.zeros(0)
    matrix = np.array([[Decimal(x) for x in row] for row in scatter], object)
    scaled, shares = [], []
    for root, count in largest_roots(characteristic_polynomial(spark, scatter), most, trace + 1):
        for vector in null_vectors(matrix, root, count):
            with decimal.localcontext(prec=DIGITS):
                scaled.append([float(x * n / root.sqrt()) for x in vector])
                shares.append(float(root / trace))
    return np.array(scaled[:most]).T, np.array(shares[:most])


def whiten(vectors: DataFrame, components: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the main components and scale them to unit variance.

    One row per vector and component (numbered from 1 by falling variance):
    the id, ``component``, ``n`` (distinct vectors that the components are
    fitted to), ``deviation`` (decimal; n**2 times the squared distance from
    the mean, exact; NULL from 39 digits on), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (the largest entry by which the covariance
    of the whitened distinct vectors differs from the identity).

    Vectors that are NULL or empty, or hold NULL or non-finite entries, are
    left out, and so are those of another length than the most frequent one
    (the greater among equals). Repeated rows are all returned and fitted once.
    Directions without variance have no component, so equal vectors, or a
    single one, give no rows. Further columns are ignored.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector").select("id", "grid")
    schema = f"{id_column} {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    widths = rows.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width = widths.width
    rows = rows.where(F.size("grid") == width)
    fit = materialize(rows.select("grid").distinct(), "distinct-vectors")
    n, sums, scatter = exact_scatter(fit, width)
    scaled, shares = components_of(spark, n, scatter, components)
    count = scaled.shape[1]
    if not count:
        return spark.createDataFrame([], schema)
    sums = np.array(sums, object)

    def centred(column: pa.Array) -> np.ndarray:
        """n times each vector less the sum of all, exact."""
        grid = grid_of(column, width)
        most = max(n * abs(int(grid.max())), n * abs(int(grid.min())), *map(abs, sums)) if len(grid) else 0
        return n * grid - sums.astype(np.int64) if most < 2**61 else n * grid.astype(object) - sums

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        far = centred(column)
        return far, (far.astype(np.float64) / n) @ scaled

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            white = np.concatenate([np.ones((batch.num_rows, 1)), project(batch.column(0))[1]], axis=1)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], names=["total"])

    parts = fit.mapInArrow(products, "total array<double>").select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect()
    total = np.array([value for _, value in sorted(map(tuple, parts))]).reshape(count + 1, count + 1) / n
    error = float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(count)).max())

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, white = project(batch.column(1))
            far = exact(far, width)
            squares = (far * far).sum(axis=1)
            squares = pa.array(squares, pa.int64()).cast(pa.decimal128(38, 0)) if far.dtype != object else pa.array(
                [Decimal(int(x)) if x < 10**38 else None for x in squares], pa.decimal128(38, 0))
            again = np.repeat(np.arange(batch.num_rows), count)
            repeated = lambda value, kind: pa.array(np.full(len(again), value), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(again)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)), repeated(n, pa.int64()),
                 squares.take(pa.array(again)), pa.array(white.ravel()), pa.array(np.tile(shares, batch.num_rows)), repeated(error, pa.float64())],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(describe, schema)
