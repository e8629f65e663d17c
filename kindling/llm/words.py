"""Words and word windows of whole texts as 64-bit hashes, computed for many texts at a time.

A word is a run of characters other than the space and the ASCII controls from tab to carriage return. Two
different words share a hash with a chance of about 2**-64, so hashes stand for words throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_CHARS = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes that are hashed in one go, which bounds the working arrays also for a very long text.
HASHED_BYTES = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


def chunks(texts: Sequence[str | None], chars: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of neighbouring texts with about ``chars`` characters, so that working arrays stay small."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


class Words:
    """The words of many texts: ``data[starts[k]:ends[k]]`` is word k, and those of text i are numbered from
    ``bounds[i]`` to ``bounds[i + 1]``. A missing text has no words. Words end at any of the ASCII ``separators``."""

    def __init__(self, texts: Sequence[str | None], separators: bytes = WHITE_SPACE) -> None:
        raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        self.data = np.frombuffer(b" ".join([*raw, b" "]), dtype=np.uint8)
        space = np.isin(np.arange(256), list(separators))[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in raw], dtype=np.int64)])
        self.bounds = np.searchsorted(self.starts, begins)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash for each word; ``fold_case`` reads A-Z as a-z."""
        codes, sums = _FOLDED if fold_case else _CODES, np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(sums):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + HASHED_BYTES)))
            starts, lengths = self.starts[first:last], self.ends[first:last] - self.starts[first:last]
            begins = np.cumsum(lengths) - lengths
            # Each byte counts by its place in its word, so the powers are as many as the longest word has bytes.
            places = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
            powers = np.full(lengths.max(), _BASE, dtype=np.uint64)
            powers[0] = 1
            values = codes[self.data[places + np.repeat(starts, lengths)]] * np.cumprod(powers, dtype=np.uint64)[places]
            sums[first:last] = np.add.reduceat(values, begins)
            first = last
        return mixed(sums)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words, also for those that span two texts."""
    count = max(0, len(hashes) - width + 1)
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mixed(total)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word windows, case folded.

    A text with fewer words has its whole sequence as its only window; one without words has none.
    """
    sets = []
    for part in chunks(texts):
        words = Words(texts[part])
        hashes = words.hashes(fold_case=True)
        windows = window_hashes(hashes, width)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - begin >= width:
                sets.append(np.unique(windows[begin : end - width + 1]))
            else:
                sets.append(window_hashes(hashes[begin:end], int(end - begin)) if end > begin else windows[:0])
    return sets
