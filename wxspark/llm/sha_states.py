"""SHA-256 over the hexadecimal digests of a run of nodes, many runs at a time.

A hexadecimal digest is 64 bytes long, which is one block of SHA-256.  So the hash state
before each child of a node is a plain row of eight numbers.  It can be kept in a table, and
hashing resumed from it with other children.
"""

from __future__ import annotations

import math

import numpy as np

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, math.isqrt(p) + 1))]
#: The constants of SHA-256: 32 bits behind the point of the primes' cube and square roots.
_ROUNDS = [np.uint32(int(math.cbrt(p) % 1 * 2**32)) for p in _PRIMES]
START = np.array([int(math.sqrt(p) % 1 * 2**32) for p in _PRIMES[:8]], np.uint32)

_HEX = np.frombuffer(b"".join(b"%02x" % i for i in range(256)), np.uint8).reshape(256, 2)


def _turn(x: np.ndarray, *steps: int) -> np.ndarray:
    out = np.zeros_like(x)
    for n in steps:
        out ^= (x >> np.uint32(n)) | (x << np.uint32(32 - n))
    return out


def _absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """``states`` (one row of eight words each) after a further block of sixteen words."""
    w = list(np.ascontiguousarray(blocks.T))
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for t in range(64):
        if t >= 16:
            near, far = w[t - 2], w[t - 15]
            small = _turn(near, 17, 19) ^ (near >> np.uint32(10))
            w.append(small + w[t - 7] + (_turn(far, 7, 18) ^ (far >> np.uint32(3))) + w[t - 16])
        one = h + _turn(e, 6, 11, 25) + ((e & f) ^ (~e & g)) + _ROUNDS[t] + w[t]
        two = _turn(a, 2, 13, 22) + ((a & b) ^ (a & c) ^ (b & c))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def absorb_digests(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """States after the hexadecimal text of one more digest (32 bytes) each."""
    return _absorb(states, _HEX[digests].reshape(len(digests), 64).view(">u4").astype(np.uint32))


def finish(states: np.ndarray, n_digests: np.ndarray) -> np.ndarray:
    """The digests, 32 bytes each, of states that have taken in ``n_digests``."""
    padding = np.zeros((len(states), 16), np.uint32)
    padding[:, 0], padding[:, 15] = 1 << 31, n_digests * 512
    return _absorb(states, padding).astype(">u4").view(np.uint8)
