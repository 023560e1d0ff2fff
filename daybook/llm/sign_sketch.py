"""32-byte sign sketches for prefiltering vectors of any dimension by cosine similarity (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a given bit with
probability angle / pi, so the Hamming distance between their sketches is binomially distributed.
"""

import math
from itertools import accumulate

import numpy as np

SKETCH_BITS = 256


def sketches(units: np.ndarray) -> np.ndarray:
    """Compute the sketch of each unit vector as a row of packed bytes."""
    hyperplanes = np.random.default_rng(units.shape[1]).standard_normal(
        (units.shape[1], SKETCH_BITS)
    )
    return np.packbits(units @ hyperplanes > 0, axis=1)


def unpack_signs(packed: bytes) -> np.ndarray:
    """Unpack concatenated sketches into rows of -1 and 1."""
    bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, SKETCH_BITS)
    return 2 * bits.astype(np.float32) - 1


def sign_cosine_lower_bound(cosine: float, risk: float) -> float:
    """Return a lower bound on the cosine between the sign sketches of two vectors with the given cosine.

    ``risk`` is the maximum probability of falling below the bound (the false negative rate).
    """
    # Apply a floor so that even parallel vectors have some tolerance for rounding error.
    mismatch_prob = max(math.acos(cosine) / math.pi, 1 / SKETCH_BITS)
    binomial_cdf = accumulate(
        math.comb(SKETCH_BITS, k)
        * mismatch_prob**k
        * (1 - mismatch_prob) ** (SKETCH_BITS - k)
        for k in range(SKETCH_BITS)
    )
    max_distance = sum(probability < 1 - risk for probability in binomial_cdf)
    return 1 - 2 * (max_distance + 0.5) / SKETCH_BITS
