"""Word and shingle hashes of whole texts, computed over arrays of bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
# Texts are hashed together up to this many bytes, and longer ones in parts. The
# working arrays take some forty times as much.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_chunk(texts: list[bytes]) -> list[np.ndarray]:
    global _POWERS
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    lengths = ends - starts
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()))
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[inside]] * _POWERS[place]
    hashes = mix(np.add.reduceat(values, first))
    return np.split(hashes, np.searchsorted(starts, ends_of_text[:-1]))


def _parts(text: bytes) -> Iterator[bytes]:
    """A text cut at blanks into parts of about `CHUNK_BYTES`."""
    at = 0
    while len(text) - at > CHUNK_BYTES and (end := text.find(b" ", at + CHUNK_BYTES)) >= 0:
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The 64-bit hashes of each text's words, in order."""
    out: list[np.ndarray] = []
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_BYTES:
            out += _hash_chunk(chunk)
            chunk, size = [], 0
        if len(text) > CHUNK_BYTES:
            out.append(np.concatenate([_hash_chunk([part])[0] for part in _parts(text)]))
            continue
        chunk.append(text)
        size += len(text)
    return out + (_hash_chunk(chunk) if chunk else [])


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of all five-word sequences.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none."""
    n = len(words)
    if not n:
        return words
    span = min(n, SHINGLE)
    total = np.full(n - span + 1, span, dtype=np.uint64)
    for k in range(span):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:n - span + 1 + k]
    return np.unique(mix(total))
