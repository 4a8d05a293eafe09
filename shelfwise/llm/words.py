"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Texts come as
an Arrow string column; the work runs over its bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed in one step, which bounds the working memory whatever the length of a text.
STEP = 1 << 19
SHINGLE = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of the SplitMix generator."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_tables(letters_only: bool = False) -> dict[str, np.ndarray]:
    """Lookup tables for hashing words; with ``letters_only``, ASCII marks also separate words."""
    codes = np.arange(256)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    if letters_only:
        space = (codes < 128) & ~np.isin(lowered, list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
    value = mix((lowered + 1).astype(_U) * _U(_BASE)) | _U(1)
    value[space] = 0

    def powers(base: int) -> np.ndarray:
        out = np.full(STEP, base, dtype=_U)
        out[0] = 1
        return np.multiply.accumulate(out)

    return {"space": space, "value": value, "up": powers(_BASE), "down": powers(_BASE_INVERSE)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts and ends in them; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Where the words of texts start; each text starts anew, also in the middle of a run."""
    blank = space[data]
    starts = ~blank
    starts[1:] &= blank[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[first] = ~blank[first]
    return np.flatnonzero(starts)


def word_hashes(texts: pa.Array, tables: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words of each text), words in order."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(texts), np.int64)
    starts = word_starts(data, bounds, tables["space"])
    counts = np.diff(np.searchsorted(starts, bounds))
    hashes = np.zeros(len(starts), _U)
    # One word may lie in several steps: the sums of its parts are added, each shifted by its place.
    for at in range(0, len(data), STEP):
        part = data[at : at + STEP]
        lo, hi = np.searchsorted(starts, (at, at + len(part)))
        terms = tables["value"][part] * tables["up"][: len(part)]
        cuts = starts[lo:hi] - at
        if lo and (hi == lo or cuts[0] > 0):
            head = terms[: cuts[0]] if hi > lo else terms
            shift = np.array([pow(_BASE, int(at - starts[lo - 1]), 1 << 64)], _U)
            hashes[lo - 1 : lo] += head.sum(dtype=_U, keepdims=True) * shift
        if hi > lo:
            hashes[lo:hi] += np.add.reduceat(terms, cuts) * tables["down"][cuts]
    return mix(hashes), counts


def opening_hashes(texts: pa.Array, tables: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes`` for the first ``length`` bytes of each word that has more."""
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds, tables["space"]) if len(data) else np.zeros(0, np.int64)
    ends = bounds[np.searchsorted(bounds, starts, side="right")]
    starts = starts[starts + length < ends]
    total = np.full(len(starts), length, _U)
    whole = np.ones(len(starts), bool)
    for k in range(length + 1):
        value = tables["value"][data[starts + k]]
        whole &= value != 0
        if k < length:
            total = total + value * tables["up"][k + 1]
    return mix(total[whole]), np.diff(np.searchsorted(starts[whole], bounds))


def shingle_sets(texts: pa.Array, tables: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    words, counts = word_hashes(texts, tables)
    weights = mix(np.arange(1, SHINGLE + 1).astype(_U)) | _U(1)
    runs = np.zeros(0, _U)
    if len(words) >= SHINGLE:
        n = len(words) - SHINGLE + 1
        runs = words[:n] * weights[0]
        for k in range(1, SHINGLE):
            runs = runs + words[k : k + n] * weights[k]
        runs = mix(runs)
    at = 0
    for count in counts.tolist():
        if count >= SHINGLE:
            own = np.sort(runs[at : at + count - SHINGLE + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif count:
            whole = (words[at : at + count] * weights[:count]).sum(dtype=_U) + _U(count)
            yield mix(np.array([whole], _U))
        else:
            yield np.zeros(0, _U)
        at += count


def pieces(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of texts of about ``most_bytes``, with each run's first row."""
    sizes = np.cumsum(np.asarray(pc.binary_length(column).fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(column):
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield at, column.slice(at, end - at)
        at = end
