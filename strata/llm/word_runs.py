"""Stretches of a text that go on repeating the same words, found while the text is read.

A text is read from its start to its end.  For each power of two it falls into
blocks of that many words, and each complete block has a catcher.  With every
further word, the text's newest words are compared with the one block of each
size that lies between one and two block sizes back.  If they are equal, words
repeat at that distance: a square, which is followed both ways to the run that
it belongs to.  A long enough run holds a whole block of the right size, so
none is missed.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.texts import with_text_columns

# A run repeats its words at least this often, and is at least this many words long.
TIMES = 3
LEAST = 24
# Words taken in at a time.
SEGMENT = 1 << 16

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareCatcher:
    """Runs of a sequence of numbers that grows at its end."""

    def __init__(self, least: int = LEAST, times: int = TIMES):
        if times < 3 or least < 4:
            raise ValueError("runs repeat at least three times and have at least four words")
        self.least, self.times = least, times
        # A run with a shorter period than the smallest block still holds one of these blocks twice.
        self.lowest = ((least + 2) // 3).bit_length() - 1
        self.words = np.zeros(0, dtype=np.int64)
        self.tails: list[np.ndarray] = []
        self.blocks: list[np.ndarray] = []
        self.equal: dict[int, dict[int, int]] = {}
        # For each word, the end and the period of the known run around it that reaches furthest.
        self.reach = np.zeros((2, 0), dtype=np.int64)

    def append(self, words: np.ndarray) -> None:
        """Take in the next words."""
        if not len(words):
            return
        before, self.words = len(self.words), np.concatenate([self.words, words])
        self.reach = np.concatenate([self.reach, np.zeros((2, len(words)), dtype=np.int64)], axis=1)
        level, new = 0, words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        while len(new):
            # ``new`` has the hashes of all pieces of this size that end in the new words.
            size = 1 << level
            if level == len(self.tails):
                self.tails.append(new[:0])
                self.blocks.append(new[:0])
            first = max(0, before - size + 1)
            self.blocks[level] = np.concatenate([self.blocks[level], new[-first % size :: size]])
            if level >= self.lowest:
                self._compare(level, np.arange(first, first + len(new)), new)
            # The pieces before them are needed too, to join pieces of this size to ones of twice the size.
            known = np.concatenate([self.tails[level], new])
            self.tails[level] = known[-size:]
            mixed = (known ^ known >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * level)
            level, new = level + 1, mixed[:-size] + known[size:]

    def _compare(self, level: int, place: np.ndarray, pieces: np.ndarray) -> None:
        """Compare each of the ``pieces``, which start at ``place``, with the block that guards its distance."""
        size, blocks = 1 << level, self.blocks[level]
        for back in (0, 1) if level == self.lowest else (1,):
            block = (place >> level) - back
            hit = np.flatnonzero((blocks[block] == pieces) & (block >= 0) & (place > block << level))
            if not len(hit):
                continue
            start = block[hit] << level
            period = place[hit] - start
            end, known = self.reach[:, start]
            new = np.flatnonzero((end < place[hit] + size) | (period % np.maximum(known, 1) > 0))
            new = new[np.lexsort([start[new], period[new]])]
            for at, distance in zip(start[new].tolist(), period[new].tolist()):
                self._follow(at, distance)

    def _follow(self, at: int, period: int) -> None:
        """Extend equal words at ``at`` and ``period`` words later as far as they go."""
        known = self.equal.setdefault(period, {})
        if known:
            start = next(reversed(known))
            if start <= at < known[start]:
                return
        end = self._until(at, period)
        if end == at:
            return
        start, step = at, 32
        while start:
            low = max(0, start - step)
            other = np.flatnonzero(self.words[low:start] != self.words[low + period : start + period])
            if len(other):
                start = low + int(other[-1]) + 1
                break
            start, step = low, 4 * step
        known.pop(start, None)
        known[start] = end
        if self._long(end + period - start, period):
            reach = self.reach[:, start : end + period]
            reach[:, reach[0] < end + period] = [[end + period], [period]]

    def _until(self, at: int, period: int) -> int:
        last, step = len(self.words) - period, 32
        while at < last:
            high = min(last, at + step)
            other = self.words[at:high] != self.words[at + period : high + period]
            first = int(other.argmax())
            if other[first]:
                return at + first
            at, step = high, 4 * step
        return at

    def _long(self, length: int, period: int) -> bool:
        return length >= max(self.least, self.times * period)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of each run in the words so far, by start and then period."""
        found: dict[tuple[int, int], int] = {}
        for period in sorted(self.equal):
            for start, end in self.equal[period].items():
                length = self._until(end, period) + period - start
                if self._long(length, period):
                    # The same stretch also repeats with multiples of its period.
                    found.setdefault((start, length), period)
        return sorted((start, length, period) for (start, length), period in found.items())


def runs_of(words: list[bytes], least: int = LEAST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in a list of words."""
    if len(words) < least:
        return []
    seen: dict[bytes, int] = {}
    numbers = np.fromiter(map(seen.setdefault, words, count()), dtype=np.int64, count=len(words))
    if 3 * len(seen) > 3 * len(words) - 2 * least:
        return []  # too few words occur again to fill a run
    catcher = SquareCatcher(least, times)
    for start in range(0, len(numbers), SEGMENT):
        catcher.append(numbers[start : start + SEGMENT])
    return catcher.runs()


def find_runs(df: DataFrame, text: str = "text", keep: list[str] | None = None, least: int = LEAST,
              times: int = TIMES) -> DataFrame:
    """``df`` with ``n_words``, ``runs`` and ``collapsed`` of each text.

    Words are what lies between ASCII white space.  A run is a stretch of at
    least ``least`` words that repeats its first ``period`` words, and no fewer,
    at least ``times`` times, the last time perhaps in part, and that neither
    neighbouring word continues.  ``runs`` lists their start (a word's number,
    from 0), length and period, by start and then period.  ``collapsed`` has the
    words, joined by single blanks, less those that a run repeats.

    Null, empty and blank texts have no words.  Rows may repeat; each is judged
    alone.  ``keep`` lists the columns to return, all by default; columns of
    these names in ``df`` are replaced.
    """
    def compute(texts: list[bytes]) -> list[pa.Array]:
        sizes, found, collapsed = [], [], []
        for raw in texts:
            words = raw.split()
            runs = runs_of(words, least, times)
            sizes.append(len(words))
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            collapsed.append(b" ".join(words))
        return [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(RUN)),
                pa.array(collapsed, pa.binary()).view(pa.string())]

    return with_text_columns(df, text, "n_words long, runs array<struct<start:long,length:long,period:long>>, "
                             "collapsed string", compute, keep)
