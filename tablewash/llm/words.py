"""Words of whole text columns as 64-bit hashes, computed for an Arrow batch at once.

A word is a run of bytes that are not separators; A-Z may count as a-z.  All work
is on flat arrays: a position-weighted sum over the bytes gives every word's
hash from two entries of one running total, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the working memory whatever a batch or text holds.
PIECE = 1 << 21
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
SHINGLE_WORDS = 5

_bytes = np.arange(256)
#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits: compares wording, not punctuation.
PUNCTUATION = (_bytes < 128) & ~np.array([chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_exact_values = mix(np.arange(1, 257, dtype=np.uint64))
_values = _exact_values.copy()
_values[65:91] = _values[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int):
    global _powers
    if len(_powers[0]) < n:
        steps = []
        for base in (_STEP, _STEP_INVERSE):
            a = np.full(max(n, PIECE + 1), base, np.uint64)
            a[0] = 1
            steps.append(np.multiply.accumulate(a))
        _powers = tuple(steps)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more entry: the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: int, size: int = 2 * PIECE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one are at most ``size`` bytes, or one row; bounds a task's memory."""
    for batch in batches:
        at = text_bytes(batch.column(column))[1]
        first = 0
        while first < len(batch):
            end = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
            yield batch.slice(first, end - first)
            first = end


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column in order, and the first word of each text (one more entry: the end).

    Null and empty texts have no words.  A-Z count as a-z unless ``fold_case`` is off.
    """
    values = _values if fold_case else _exact_values
    data, starts = text_bytes(texts)
    hashes, firsts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # cut between words; a longer word takes a longer piece
            gaps = np.flatnonzero(separators[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + PIECE, len(data))
        piece = data[at:end]
        inside = ~separators[piece]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        inner = starts[np.searchsorted(starts, at, "right"):np.searchsorted(starts, end, "left")] - at
        begins[inner] = inside[inner]
        ends[inner - 1] = inside[inner - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        power, inverse = _powers_to(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], out=total[1:])
        hashes.append(mix((total[last + 1] - total[first]) * inverse[first]))
        firsts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), starts, "left")


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every entry, which text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a text, with bounds as in :func:`word_hashes`.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(out_counts)])
    at = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], out_counts)
    length = np.repeat(np.minimum(counts, size), out_counts)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = length.astype(np.uint64)
    for k in range(size):
        total += np.where(length > k, padded[at + k] * weights[k], np.uint64(0))
    return mix(total), out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values once and ascending, with their bounds; sorts ``values`` in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
