"""Byte-level BPE over whole texts, with vectorised pre-tokenisation.

Texts are cut into pieces (words with their leading space, numbers, runs of
other signs, white space and English contractions) by a small state machine.
Each character stands for a function from states to states.  Functions compose
associatively, so the states before all characters of a batch follow from a
scan over blocks that numpy runs side by side, without a regular expression.
Pieces are then encoded by merging pairs, and remembered.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.texts import with_text_columns

# What a character is to the state machine.
LETTER, NUMBER, SIGN, SHORT, LONG, SPACE_BEFORE, GAP_BEFORE, GAP = range(8)
# States: inside letters, numbers, signs or white space; after a space that the next run takes in;
# one or two letters before a contraction ends; at the start of a piece.
IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_GAP, SPACED, ONE_LEFT, TWO_LEFT, FRESH = range(8)
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
BLOCK = 64
NO_RANK = 2**31 - 1
# Pieces a worker remembers; it starts afresh beyond that.
REMEMBERED = 250_000


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {ONE_LEFT: FRESH, TWO_LEFT: ONE_LEFT}.get(state, IN_LETTERS)
    if kind == NUMBER:
        return IN_NUMBERS
    if kind in (SHORT, LONG) and state not in (IN_SIGNS, SPACED):
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {SPACE_BEFORE: SPACED, GAP_BEFORE: FRESH, GAP: IN_GAP}.get(kind, IN_SIGNS)


def _starts_piece(state: int, kind: int) -> bool:
    if kind == LETTER:
        return state not in (IN_LETTERS, SPACED, ONE_LEFT, TWO_LEFT)
    if kind == NUMBER:
        return state not in (IN_NUMBERS, SPACED)
    if kind in (SIGN, SHORT, LONG):
        return state not in (IN_SIGNS, SPACED)
    return not (kind == GAP and state == IN_GAP)


@lru_cache(maxsize=1)
def machine() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What functions i and j make one after the other, at 16 i + j; of each function its final state
    at a text's start; then by (state, kind) whether a piece starts, and the functions'
    numbers by kind, first for characters inside a text and then for the first one of a text."""
    single = [tuple(_next_state(s, k) for s in range(8)) for k in range(8)]
    functions = {f: i for i, f in enumerate(dict.fromkeys([*single, *[(f[FRESH],) * 8 for f in single]]))}
    pending = list(functions)
    while pending:
        f = pending.pop()
        for g in single:
            both = tuple(g[s] for s in f)
            if both not in functions:
                functions[both] = len(functions)
                pending.append(both)
    known = list(functions)
    assert len(known) <= 16
    compose = np.zeros(256, dtype=np.uint8)
    for i, f in enumerate(known):
        for j, g in enumerate(known):
            compose[i << 4 | j] = functions[tuple(g[s] for s in f)]
    starts = np.array([[_starts_piece(s, k) for k in range(8)] for s in range(8)])
    numbers = np.array([[functions[f] for f in single], [functions[(f[FRESH],) * 8] for f in single]], dtype=np.uint8)
    return compose, np.array([f[FRESH] for f in known], dtype=np.int8), starts, numbers


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SIGN or GAP by code point."""
    major = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((major.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)),
                        np.int8, sys.maxunicode + 1)
    kinds[[ord(c) for c in WHITE_SPACE]] = GAP
    return kinds


def scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Running composition of ``functions``: blocks side by side, then the blocks' totals the same way."""
    n = len(functions)
    if n <= BLOCK:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1] << 4 | out[i]]
        return out
    blocks = -(-n // BLOCK)
    table = np.zeros(blocks * BLOCK, dtype=functions.dtype)
    table[:n] = functions
    table = np.ascontiguousarray(table.reshape(blocks, BLOCK).T)
    for i in range(1, BLOCK):
        table[i] = compose[table[i - 1] << 4 | table[i]]
    before = scan(table[-1], compose)[:-1]
    table[:, 1:] = compose[before << 4 | table[:, 1:]]
    return table.T.ravel()[:n]


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces start in texts laid end to end; ``first`` has the place of each text's first character."""
    compose, state_of, starts, numbers = machine()
    kinds = character_kinds()[codes]
    opens = np.zeros(len(codes) + 1, dtype=bool)
    opens[first] = opens[-1] = True
    gap = kinds == GAP
    last_gap = gap & ~np.append(gap[1:], True) & ~opens[1:]
    kinds[last_gap] = np.where(codes[last_gap] == 32, SPACE_BEFORE, GAP_BEFORE)
    quote = np.flatnonzero(codes == 39)
    after = np.append(codes, [0, 0])
    inside = np.append(opens, [True, True])
    a = np.where(inside[quote + 1], 0, after[quote + 1])
    b = np.where(inside[quote + 1] | inside[quote + 2], 0, after[quote + 2])
    pair = a.astype(np.int64) << 32 | b
    kinds[quote[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    kinds[quote[np.isin(pair, [ord(x) << 32 | ord(y) for x, y in ("re", "ve", "ll")])]] = LONG
    done = scan(numbers[opens[:-1].astype(np.int8), kinds], compose)
    state = np.append(np.int8(FRESH), state_of[done[:-1]])
    return np.flatnonzero(starts[state, kinds] | opens[:-1])


class PairTable:
    """What two neighbouring tokens merge into, as a hash table over numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        keys, merged = (np.array(column, dtype=np.int64) for column in zip(*pairs or [(0, NO_RANK)]))
        self.bits = max(4, int(len(keys) * 1.5).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            chosen = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[chosen]], self.merged[slots[chosen]] = keys[chosen], merged[chosen]
            left = np.ones(len(keys), dtype=bool)
            left[chosen] = False
            keys, merged, slots = keys[left], merged[left], (slots[left] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token each pair merges into, ``NO_RANK`` where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        met = self.keys[slots]
        out = np.where(met == keys, self.merged[slots], NO_RANK)
        pending = np.flatnonzero((met != keys) & (met != -1))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            met = self.keys[slots[pending]]
            hit = pending[met == keys[pending]]
            out[hit] = self.merged[slots[hit]]
            pending = pending[(met != keys[pending]) & (met != -1)]
        return out


class Codec:
    """Encodes and decodes with one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.parts = [b""] * (max(ranks.values(), default=-1) + 1)
        for part, rank in ranks.items():
            self.parts[rank] = part
        self.of_byte = np.array([ranks.get(bytes([b]), 0) for b in range(256)], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable({part: rank for rank, part in enumerate(self.parts) if part})

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (packed 32-bit numbers) of each piece.

        A piece starts as its bytes; then its first pair of lowest rank is joined
        until no pair has a rank.  All pieces take each step together.
        """
        if not pieces:
            return []
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        tokens = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = np.append(np.where(owner[1:] == owner[:-1], self.pairs.merge_of(tokens[:-1], tokens[1:]), NO_RANK),
                          NO_RANK)
        done = []
        while len(tokens):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(tokens))))
            open_ = best < NO_RANK
            done.append((owner[~open_], tokens[~open_]))
            owner, tokens, ranks, best = owner[open_], tokens[open_], ranks[open_], best[open_]
            lowest = np.flatnonzero(ranks == best)
            lowest = lowest[np.append(True, owner[lowest][1:] != owner[lowest][:-1])[: len(lowest)]]
            tokens[lowest] = ranks[lowest]
            keep = np.ones(len(tokens), dtype=bool)
            keep[lowest + 1] = False
            joined = (np.cumsum(keep) - 1)[lowest]
            owner, tokens, ranks = owner[keep], tokens[keep], ranks[keep]
            for left in (joined, joined[joined > 0] - 1):
                right = np.minimum(left + 1, len(tokens) - 1)
                ranks[left] = np.where((right > left) & (owner[left] == owner[right]),
                                       self.pairs.merge_of(tokens[left], tokens[right]), NO_RANK)
        owner, tokens = (np.concatenate(column) for column in zip(*done))
        packed = tokens[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts and how many each has; the places where pieces start and how many each has.

        Equal pieces of the batch are encoded once; they are told apart by a
        64-bit hash of their characters.
        """
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        begins, joined = np.cumsum(sizes) - sizes, "".join(texts)
        if not joined:
            return np.zeros(0, dtype=np.int32), sizes, np.zeros(0, dtype=np.int32), sizes
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = piece_starts(codes, begins[sizes > 0])
        length = np.diff(np.append(starts, len(codes)))
        place = np.arange(len(codes)) - np.repeat(starts, length)
        factor = spread_numbers(1 << int(length.max()).bit_length()) | np.uint64(1)
        hashes = np.add.reduceat(spread_numbers(sys.maxunicode + 1)[codes] * factor[place], starts)
        _, some, which = np.unique(hashes, return_index=True, return_inverse=True)
        pieces = [joined[a:b] for a, b in zip(starts[some].tolist(), (starts + length)[some].tolist())]
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, pieces
        self.known.update(zip(new, self.merge([p.encode("utf-8", "surrogatepass") for p in new])))
        packed = [self.known[p] for p in pieces]
        held = np.array([len(p) // 4 for p in packed])
        tokens, offset = np.frombuffer(b"".join(packed), dtype=np.int32), np.cumsum(held) - held
        count = held[which]
        ends = np.cumsum(count)
        ids = tokens[np.arange(ends[-1]) + np.repeat(offset[which] - (ends - count), count)]
        cuts = np.searchsorted(starts, np.append(begins, len(codes)))
        return (ids, np.diff(np.append(0, ends)[cuts]), (starts - np.repeat(begins, np.diff(cuts))).astype(np.int32),
                np.diff(cuts))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.parts.__getitem__, ids))


@lru_cache(maxsize=None)
def spread_numbers(n: int) -> np.ndarray:
    """``n`` fixed numbers that look random, spread over 64 bits."""
    return np.random.Generator(np.random.PCG64(n)).integers(0, 2**64, n, dtype=np.uint64)


def read_ranks(path: str) -> bytes:
    """A vocabulary file: on each line a token's bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """The worker's codec for the text of a vocabulary file."""
    return Codec({base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())})


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``ids``, the token ids of each whole text, and ``starts``, where its pieces begin.

    ``vocabulary`` is a file of ranked byte strings on the driver; it holds one
    entry per token and is sent to every worker.  ``starts`` counts code points,
    so any piece of the text can be found from its tokens.  Null and empty texts
    have no tokens.  Columns of these names in ``df`` are replaced; ``keep``
    lists the columns to return, all by default.
    """
    held = df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def encode(texts: list[bytes]) -> list[pa.Array]:
        ids, n_ids, starts, n_starts = codec(held.value).encode([t.decode("utf-8", "replace") for t in texts])
        return [_lists(ids, n_ids), _lists(starts, n_starts)]

    return with_text_columns(df, text, "ids array<int>, starts array<int>", encode, keep)


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the token ids stand for; no ids, or null, give no bytes."""
    held = df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kept = [c for c in df.columns if c != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = codec(held.value)
        for batch in batches:
            lists = batch.column("_ids")
            bounds, flat = lists.offsets.to_pylist(), lists.values.to_numpy()
            texts = [parts.decode(flat[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.binary())],
                                             names=[*kept, decoded])

    rows = df.select(*kept, F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("_ids"))
    return rows.mapInArrow(decode, StructType([*rows.select(*kept).schema.fields, StructField(decoded, BinaryType())]))
