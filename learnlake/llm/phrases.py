"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed the way a dictionary compressor does it: each phrase is the
longest one seen so far plus one character. Texts that would compress well
together share many phrases. The fingerprint keeps the smallest hashes of the
phrase set, from which the share of common phrases of two texts is estimated; for
texts with fewer phrases than the fingerprint holds, it is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 48
HEX_DIGITS = 8
# Base of the phrases' polynomial hashes; odd, so it has an inverse.
BASE = 0xD1342543DE82EF95


def phrase_lengths(text: str) -> np.ndarray:
    """Lengths of a text's dictionary phrases in order; together they make up the text.

    An unfinished phrase at the end repeats an earlier one and is left out.
    """
    phrases: dict[str, None] = {}
    phrase = ""
    for sign in text:
        phrase += sign
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return np.fromiter(map(len, phrases), dtype=np.int64, count=len(phrases))


@lru_cache(maxsize=16)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    factors = np.ones((2, size), dtype=np.uint64)
    factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(factors, axis=1))


def phrase_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of each phrase, from running sums over the text."""
    lengths = phrase_lengths(text)
    signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    rising, falling = _powers(1 << max(16, len(signs).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(signs * rising[:len(signs)])])
    ends = np.cumsum(lengths)
    starts = ends - lengths
    mixed = (sums[ends] - sums[starts]) * falling[starts]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def lowest_hashes(text: str, size: int) -> str:
    """The ``size`` smallest phrase hashes in order, as hex digits; empty for an empty text."""
    hashes = phrase_hashes(text)
    if len(hashes) > 4 * size:
        hashes = np.partition(hashes, 2 * size)[:2 * size]
    return np.unique(hashes)[:size].astype(">u4").tobytes().hex()


def phrase_fingerprint(text: Column, size: int = SIZE) -> Column:
    """Fingerprint of each text; null and empty texts give an empty string, equal texts equal ones."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([lowest_hashes(t or "", size) for t in texts], dtype=object)
    return of(text)


def common_share(first: str, second: str, size: int) -> float:
    """Of the ``size`` smallest hashes of both texts together, the share that both hold."""
    a, b = ({f[i:i + HEX_DIGITS] for i in range(0, len(f), HEX_DIGITS)} for f in (first, second))
    lowest = sorted(a | b)[:size]
    return len(a.intersection(b, lowest)) / len(lowest) if lowest else 1.0


def likeness(first: Column, second: Column, size: int = SIZE) -> Column:
    """Estimated share of common phrases, from 0 to 1, of two fingerprints of ``size``.

    Two empty texts are alike (1), an empty and another text are not (0). A null
    fingerprint counts as that of an empty text.
    """
    @F.pandas_udf("double")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series([common_share(x or "", y or "", size) for x, y in zip(a, b)], dtype=float)
    return of(first, second)
