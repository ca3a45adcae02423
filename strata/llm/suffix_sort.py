"""Deep-shallow sorting of suffixes, in numpy and for all groups at once."""

from __future__ import annotations

import numpy as np

# Suffixes are first sorted by so many bytes; those that agree in them go into blind tries.
SHALLOW = 16


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For each place the eight bytes from there on as one number, filled up with zeros at the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    words = padded[: len(text)].copy()
    for i in range(1, 8):
        words = words << np.uint64(8) | padded[i : len(text) + i]
    return words


def common_length(words: np.ndarray, a: np.ndarray, b: np.ndarray, known: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, the suffixes at ``a`` and ``b`` share, given that they share ``known``."""
    length, open_ = known.copy(), np.arange(len(a))
    while len(open_):
        at = length[open_]
        differ = words[a[open_] + at] ^ words[b[open_] + at]
        same = sum((differ >> np.uint64(56 - 8 * i) == 0).astype(np.int64) for i in range(8))
        length[open_] = np.minimum(at + same, depth)
        open_ = open_[(same == 8) & (length[open_] < depth)]
    return length


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``depth`` bytes, and a number for each that equal ones share.

    ``text`` must go on for ``depth`` + 8 bytes after each start.  The first
    bytes are sorted by two keys of eight, as a multikey quicksort would split
    them.  Groups that agree in these are ordered by blind tries: one suffix of
    a group is its spine, and the others hang off it at the length they share
    with it, by the next byte alone.  What hangs at one place is a group again.
    """
    words = eight_bytes(text)
    order = np.lexsort((words[starts + 8], words[starts]))
    at = starts[order]
    new = np.append(True, (words[at[1:]] != words[at[:-1]]) | (words[at[1:] + 8] != words[at[:-1] + 8]))[: len(at)]
    group = np.cumsum(new) - 1
    rank = np.flatnonzero(new)[group] if len(at) else group
    shared = np.full(len(at), SHALLOW, dtype=np.int64)
    pending = np.flatnonzero(np.bincount(group, minlength=len(at))[group] > 1)
    while len(pending):
        # ``pending`` holds whole groups, in order; ``rank`` is the place where a group begins.
        first = np.append(True, rank[pending][1:] != rank[pending][:-1])
        spine = np.repeat(at[pending[first]], np.diff(np.append(np.flatnonzero(first), len(pending))))
        own = at[pending]
        length = common_length(words, own, spine, shared[pending], depth)
        equal = length >= depth
        here, there = text[own + np.minimum(length, depth - 1)], text[spine + np.minimum(length, depth - 1)]
        # Lower branches come first, the shallowest of them first; then the spine, then higher branches, deepest first.
        side = np.where(equal, 0, np.where(here < there, length - depth - 1, depth + 1 - length))
        sort = np.lexsort((here * ~equal, side, rank[pending]))
        key = np.stack([rank[pending], side, here * ~equal])[:, sort]
        at[pending], order[pending] = own[sort], order[pending][sort]
        shared[pending] = np.minimum(length[sort] + 1, depth)
        change = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))
        rank[pending] = pending[np.flatnonzero(change)][np.cumsum(change) - 1]
        size = np.diff(np.append(np.flatnonzero(change), len(pending)))
        pending = pending[(np.repeat(size, size) > 1) & ~equal[sort]]
    return order, rank
