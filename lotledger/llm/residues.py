"""Exact integer matrix multiplication on single-precision hardware, using a residue number system.

float32 represents integers exactly only up to 2**24. Residues modulo a prime below 256 keep a sum of a thousand
products within that limit. The matrices are therefore multiplied once per prime with the fast float32 routine, and the
results are combined with the Chinese remainder theorem. The largest possible product determines the number of primes.
"""

import math
from itertools import accumulate

import numpy as np

PRIMES = tuple(
    number
    for number in range(255, 2, -1)
    if all(number % divisor for divisor in range(2, number))
)
# Sentinel for a product that does not fit in 64 bits.
OVERFLOW = np.iinfo(np.int64).min

_TERMS_PER_CHUNK = 2**24 // (PRIMES[0] // 2) ** 2


def compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the inner product of each row of ``left`` with each row of ``right``, or ``OVERFLOW`` where too large.

    The entries must be integers below 2**140, and may be stored as doubles.
    """
    bound = left.shape[1] * math.prod(
        int(np.abs(matrix).max(initial=0)) for matrix in (left, right)
    )
    moduli = list(accumulate(PRIMES, int.__mul__, initial=1))
    n_primes = next(
        count for count, modulus in enumerate(moduli) if modulus > 2 * bound + 1
    )
    digits = _to_mixed_radix(
        [_product_modulo(left, right, prime) for prime in PRIMES[:n_primes]]
    )
    products = _from_mixed_radix(digits, np.int64)
    if bound >= 2**63:
        # Detect int64 overflow: a wrapped value is far from the same sum computed in float64.
        products[
            np.abs(_from_mixed_radix(digits, np.float64) - products) > 2.0**62
        ] = OVERFLOW
    return products


def _centred_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues modulo ``prime`` with the smallest absolute value."""
    return values - (values + prime // 2) // prime * prime


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    reduced = (np.fmod(matrix, prime).astype(np.int32) for matrix in (left, right))
    rows, columns = (
        _centred_residues(matrix, prime).astype(np.float32) for matrix in reduced
    )
    product = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, left.shape[1], _TERMS_PER_CHUNK):
        chunk = slice(start, start + _TERMS_PER_CHUNK)
        product = _centred_residues(
            product + (rows[:, chunk] @ columns[:, chunk].T).astype(np.int32), prime
        )
    return product


def _to_mixed_radix(residues: list[np.ndarray]) -> list[np.ndarray]:
    """Convert residues to mixed-radix digits with Garner's algorithm. Zero-centred digits preserve the sign."""
    digits: list[np.ndarray] = []
    for digit, prime in zip(residues, PRIMES, strict=False):
        for prev_digit, prev_prime in zip(digits, PRIMES, strict=False):
            digit = _centred_residues(
                (digit - prev_digit) * pow(prev_prime, -1, prime), prime
            )
        digits.append(digit)
    return digits


def _from_mixed_radix(digits: list[np.ndarray], dtype: type) -> np.ndarray:
    total = np.zeros(digits[0].shape, dtype)
    for digit, prime in reversed(list(zip(digits, PRIMES, strict=False))):
        total *= prime
        total += digit
    return total
