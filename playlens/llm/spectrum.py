"""Eigenvalues and eigenvectors of symmetric integer matrices, from exact arithmetic.

The characteristic polynomial is computed modulo many primes, each by reduction to Hessenberg form,
and put together by the Chinese remainder theorem.  All its roots are real, so Descartes' rule of
signs counts those above any number exactly, equal ones included, and halving an interval finds
each root to any precision.  Eigenvectors come from inverse iteration near the null space of the
matrix less the eigenvalue.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

#: Binary places to which roots are found beyond the point, and their significant bits.
PLACES, PRECISION = 64, 60


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test; these bases decide it for all ``n`` below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes below 2^31 whose product exceeds twice any coefficient of the polynomial of a
    positive semidefinite ``matrix``."""
    size = len(matrix)
    mean = sum(matrix[i][i] for i in range(size)) // size + 1
    # The k-th coefficient is at most C(size, k) times the k-th power of the mean eigenvalue.
    product, wanted, found, n = 1, 2 * (1 + mean) ** size, [], 2 ** 31 - 1
    while product <= wanted:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial of ``matrix`` (entries below ``p``), from the constant."""
    h, size = matrix.copy(), len(matrix)
    for m in range(1, size - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        if filled[0]:
            other = m + int(filled[0])
            h[[m, other]] = h[[other, m]]
            h[:, [m, other]] = h[:, [other, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        # The polynomial of the first k rows and columns, from those of fewer.
        leading[k, 1:] = leading[k - 1, :-1]
        below, weights = 1, np.zeros(k, dtype=np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * below % p
            below = below * int(h[i, i - 1]) % p if i else below
        leading[k] = (leading[k] - (leading[:k] * weights[:, None] % p).sum(axis=0)) % p
    return leading[size]


def combine(primes: Iterable[int], remainders: Iterable[np.ndarray]) -> list[int]:
    """Integers of either sign from their remainders modulo each prime."""
    primes = list(primes)
    product = math.prod(primes)
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    values = [sum(int(r) * share for r, share in zip(column, shares)) % product for column in zip(*remainders)]
    return [v - product if 2 * v > product else v for v in values]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots exceed ``a``: sign changes among the coefficients of p(x + a)."""
    shifted = polynomial.copy()
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += a * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * a + c
    return total


def largest_roots(polynomial: list[int], wanted: int) -> list[int]:
    """The ``wanted`` largest positive roots, falling, each as often as it occurs, times ``2 ** PLACES``.

    ``polynomial`` is monic and has no other roots than real ones from 0 up.
    """
    size = len(polynomial) - 1
    scaled = [c << PLACES * (size - i) for i, c in enumerate(polynomial)]
    top = max(1, -scaled[-2])

    def split(low: int, high: int, above_low: int, above_high: int) -> Iterator[int]:
        """Roots in (low, high], the largest first."""
        if above_low == above_high or above_high >= wanted:
            return
        if above_low - above_high == 1 and low:
            # A single root lies where the sign changes.
            sign = _value(scaled, high) >= 0
            while high - low > max(1, high >> PRECISION):
                middle = (low + high) // 2
                if (_value(scaled, middle) >= 0) == sign and _value(scaled, middle):
                    high = middle
                else:
                    low = middle
            yield high
        elif high - low <= max(1, high >> PRECISION):
            yield from [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            yield from split(middle, high, above, above_high)
            yield from split(low, middle, above_low, above)

    return list(split(0, top, _roots_above(scaled, 0), 0))[:wanted]


def eigenvectors(matrix: list[list[int]], values: list[int]) -> np.ndarray:
    """Unit eigenvectors as columns, for eigenvalues as ``largest_roots`` gives them.

    Each is made orthogonal to those before it, which also parts equal eigenvalues.
    """
    size, start = len(matrix), np.random.default_rng(0)
    scale = max(1, sum(matrix[i][i] for i in range(size)))
    found = np.zeros((size, 0))
    for value in values:
        # The difference is exact before it is rounded; the last bits keep it solvable.
        near = np.array([[((c << PLACES) - (value if i == j else 0)) / (scale << PLACES) for j, c in enumerate(row)]
                         for i, row in enumerate(matrix)]) + np.eye(size) * 1e-17
        vector = start.normal(size=size)
        for _ in range(4):
            vector -= found @ (found.T @ vector)
            vector = _solve(near, vector / np.linalg.norm(vector))
        for _ in range(2):
            vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return found


def _solve(near: np.ndarray, vector: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(near, vector)
    except np.linalg.LinAlgError:
        return np.linalg.solve(near + np.eye(len(near)) * 1e-15, vector)
