"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, to any precision.

The characteristic polynomial is found exactly: modulo many primes by reduction to
Hessenberg form, then from its residues by the Chinese remainder theorem. All its roots are
real, so the number of roots above a point equals the number of sign changes in the
coefficients of the polynomial shifted to that point, and bisection isolates the largest
roots for certain. An eigenvector spans the null space of the matrix less its eigenvalue;
inverse iteration in fixed-point numbers finds it. Primes, coefficients and eigenvectors are
independent of each other, so each is work for a Spark task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits behind the point of an eigenvalue, and of the numbers in inverse iteration.
ROOT_BITS = 128
SOLVE_BITS = 448


def primes_for(bits: int) -> list[int]:
    """Primes just below 2 ** 31 whose product has more than ``bits`` binary digits."""
    found, at, total = [], 2**31 - 1, 0.0
    while total <= bits + 1:
        # These bases prove primality below 3,215,031,751.
        if all(at % q for q in (3, 5, 7, 11, 13)) and all(_strong(at, base) for base in (2, 3, 5, 7)):
            found.append(at)
            total += math.log2(at)
        at -= 2
    return found


def _strong(number: int, base: int) -> bool:
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    x = pow(base, odd, number)
    return x == 1 or any(pow(x, 1 << i, number) == number - 1 for i in range(twos))


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(v, -1, p) if v else 0 for v, p in zip(values.tolist(), primes.tolist())], np.int64)


def polynomial_residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, one row a prime, constant first."""
    size, p = len(matrix), np.array(primes, np.int64)
    line, each = p[:, None], np.arange(len(primes))
    h = np.array([(matrix % q).astype(np.int64) for q in primes]).reshape(len(primes), size, size)
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        rows, swapped = h[each, pivot].copy(), h[:, m].copy()
        h[each, pivot], h[:, m] = swapped, rows
        columns, swapped = h[each, :, pivot].copy(), h[:, :, m].copy()
        h[each, :, pivot], h[:, :, m] = swapped, columns
        factor = h[:, m + 1 :, m - 1] * _inverse(h[:, m, m - 1], p)[:, None] % line
        h[:, m + 1 :] = (h[:, m + 1 :] - factor[:, :, None] * h[:, m, None, :] % line[:, None]) % line[:, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factor[:, None] % line[:, None]).sum(axis=2)) % line
    parts = np.zeros((size + 1, len(primes), size + 1), np.int64)  # polynomials of the leading blocks
    parts[0, :, 0] = 1
    for k in range(1, size + 1):
        own = np.roll(parts[k - 1], 1, axis=1) - h[:, k - 1, k - 1, None] * parts[k - 1] % line
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            own -= (h[:, i - 1, k - 1] * below % p)[:, None] * parts[i - 1] % line
        parts[k] = own % line
    return parts[size]


def combined(residues: list[int], primes: list[int]) -> int:
    """The integer of smallest size with these residues."""
    value, product = 0, 1
    for residue, prime in zip(residues, primes):
        value += product * ((residue - value) * pow(product, -1, prime) % prime)
        product *= prime
    return value - product if 2 * value > product else value


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of a symmetric integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    mean = max(1, -(-trace // size))  # a coefficient is at most what equal eigenvalues would give
    primes = primes_for(max(math.comb(size, k).bit_length() + k * mean.bit_length() for k in range(size + 1)) + 1)
    shared = spark.sparkContext.broadcast(matrix)  # its size depends on the dimensions alone

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            for i in range(0, len(own), 16):
                part = own[i : i + 16]
                found = polynomial_residues(shared.value, part)
                yield pa.RecordBatch.from_pydict({
                    "power": np.tile(np.arange(size + 1), len(part)), "prime": np.repeat(part, size + 1), "residue": found.ravel()})

    def combine(table: pa.Table) -> pa.Table:
        value = combined(table["residue"].to_pylist(), table["prime"].to_pylist())
        return pa.table({"power": table["power"][:1], "value": pa.array([hex(value)])})

    residues = spark.createDataFrame([(p,) for p in primes], "prime bigint").mapInArrow(reduce, "power bigint, prime bigint, residue bigint")
    rows = residues.groupBy("power").applyInArrow(combine, "power bigint, value string").collect()  # one row a dimension
    return [int(r.value, 16) for r in sorted(rows, key=lambda r: r.power)]


def roots_above(polynomial: list[int], point: int, bits: int = 0) -> int:
    """How many roots of a polynomial with real roots alone exceed ``point`` / 2 ** ``bits``, which is positive or 0."""
    if point == 0:
        terms = polynomial
    else:
        degree = len(polynomial) - 1
        # With x = point (y + 1) the roots in question are those with positive y.
        terms = [c * point**k << bits * (degree - k) for k, c in enumerate(polynomial)][::-1]
        for last in range(len(terms), 1, -1):
            terms[:last] = accumulate(terms[:last])
    signs = [c > 0 for c in terms if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value_sign(polynomial: list[int], point: int, bits: int) -> int:
    value, scale = 0, 0
    for c in reversed(polynomial):
        value, scale = value * point + (c << scale), scale + bits
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], most: int, limit: int) -> list[tuple[int, int]]:
    """The ``most`` largest positive roots as (root * 2 ** ROOT_BITS rounded down, multiplicity), falling.

    ``limit`` is an integer above all roots. Roots that agree in all these digits count as one.
    """
    found: list[tuple[int, int]] = []
    wanted = min(most, roots_above(polynomial, 0))
    above, high = 0, limit << ROOT_BITS
    while above < wanted:
        low, top, count = 0, high, None
        while top - low > 1:
            middle = (low + top) // 2
            if count == above + 1 and (sign := _value_sign(polynomial, low, ROOT_BITS)):
                # One root is left between the two, so its change of sign will do.
                while top - low > 1:
                    low, top = (middle, top) if _value_sign(polynomial, middle, ROOT_BITS) == sign else (low, middle)
                    middle = (low + top) // 2
                break
            here = roots_above(polynomial, middle, ROOT_BITS)
            if here > above:
                low, count = middle, here
            else:
                top = middle
        count = roots_above(polynomial, low, ROOT_BITS)
        found.append((low, count - above))
        above, high = count, low + 1
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal vectors, as columns, that span the null space of ``matrix`` less ``root``."""
    size, scale = len(matrix), max(1, int(np.trace(matrix)))
    one = 1 << SOLVE_BITS
    own = matrix.astype(object) * one // scale
    own[np.diag_indices(size)] -= (root << SOLVE_BITS - ROOT_BITS) // scale
    order = list(range(size))
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(own[k + i, k]))
        own[[k, pivot]] = own[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        own[k, k] = own[k, k] or 1
        own[k + 1 :, k] = own[k + 1 :, k] * one // own[k, k]
        own[k + 1 :, k + 1 :] -= own[k + 1 :, k, None] * own[k, None, k + 1 :] >> SOLVE_BITS
    draw = np.random.default_rng(count)
    vectors = []
    for _ in range(count):
        x = np.array([int(v) << SOLVE_BITS - 20 for v in draw.integers(1, 1 << 20, size)], object)
        for _ in range(2):
            x = x[order]
            for k in range(size):
                x[k + 1 :] -= own[k + 1 :, k] * x[k] >> SOLVE_BITS
            for k in reversed(range(size)):
                x[k] = x[k] * one // own[k, k]
                x[:k] -= own[:k, k] * x[k] >> SOLVE_BITS
            for other in vectors:
                x = x - other * int(x @ other >> SOLVE_BITS) // one
            x = x * one // max(1, math.isqrt(int(x @ x)))
        vectors.append(x)
    return np.array([[float(Fraction(v, one)) for v in x] for x in vectors]).T


def largest_components(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[Fraction], np.ndarray]:
    """Up to ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    roots = largest_roots(characteristic_polynomial(spark, matrix), most, int(np.trace(matrix)) + 1) if size else []
    if not roots:
        return [], np.zeros((size, 0))
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, count in zip(*(batch.column(c).to_pylist() for c in ("place", "root", "count"))):
                found = null_vectors(shared.value, int(root, 16), count).T
                yield pa.RecordBatch.from_arrays([pa.array([place] * count), pa.array(found.tolist())], names=["place", "vector"])

    rows = spark.createDataFrame([(i, hex(r), n) for i, (r, n) in enumerate(roots)], "place bigint, root string, count bigint")
    solved = rows.repartition(len(roots), "place").mapInArrow(solve, "place bigint, vector array<double>").collect()
    vectors = np.array([r.vector for r in sorted(solved, key=lambda r: r.place)]).T
    values = [Fraction(r, 1 << ROOT_BITS) for r, n in roots for _ in range(n)]
    return values[:most], vectors[:, :most]
