"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

Fingerprints of 64 bits are cut into blocks, so that two that differ in few
bits differ in at most ``t`` bits of some block.  In each block the words of a
covering code serve as anchors: no block value is further than 1 bit from one.
Every fingerprint goes to all anchors within 1 + t bits of its block, so a near
pair always meets at an anchor, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import lowest_keys
from strata.llm.storage import stored
from strata.llm.texts import numbered, with_text_columns
from strata.llm.tiles import tiled
from strata.operators.skew import shuffle_parts

SHINGLE_SEED = 42
BITS = 64
# Bits of a block that the perfect Hamming code covers with radius 1; the block's others are taken as they are.
CODED_BITS = 15
BLOCKS = 3
# Fingerprints at one anchor that are compared with as many others in one group.
TILE = 1 << 14
# Up to so many fingerprints at an anchor, near pairs are listed one by one.
PAIRED = 64


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of each run of ``length`` lower-cased words, repeats included; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - length + 1)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in
                        zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)


def fingerprint_of(hashes: np.ndarray) -> int:
    """Bit i is set where it is set in more than half of the hashes."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, length: int = 4, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``fingerprint``, the SimHash of each whole text as a signed long; 0 for a text without words."""
    def compute(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([fingerprint_of(shingle_hashes(t, length)) for t in texts], pa.int64())]
    return with_text_columns(df, text, "fingerprint long", compute, keep)


def blocks_of(size: int = BITS, count: int = BLOCKS) -> list[tuple[int, int]]:
    """First bit and number of bits of each block."""
    cuts = [size * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def code_errors(values: np.ndarray) -> np.ndarray:
    """Place (from 1) of the bit in which each value's low 15 bits differ from the Hamming code, else 0."""
    out = np.zeros(len(values), dtype=np.uint64)
    for place in range(1, CODED_BITS + 1):
        out ^= (values >> np.uint64(place - 1) & np.uint64(1)) * np.uint64(place)
    return out


def home_anchor(values: np.ndarray) -> np.ndarray:
    """The closest anchor of each block value, at most one bit away."""
    errors = code_errors(values)
    return values ^ np.where(errors > 0, np.uint64(1) << np.maximum(errors, np.uint64(1)) - np.uint64(1), np.uint64(0))


def anchors_within(values: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor at most ``reach`` bits from each block value of ``size`` bits."""
    rows, found, errors = [], [], code_errors(values)
    for flips in range(reach + 1):
        for places in combinations(range(size), flips):
            mask, error = 0, 0
            for p in places:
                mask |= 1 << p
                error ^= p + 1 if p < CODED_BITS else 0
            rows.append(np.flatnonzero(errors == error))
            found.append(values[rows[-1]] ^ np.uint64(mask))
    return np.concatenate(rows), np.concatenate(found)


def _block(prints: np.ndarray, first: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    first, size = np.asarray(first, dtype=np.uint64), np.asarray(size, dtype=np.uint64)
    return prints >> first & (np.uint64(1) << size) - np.uint64(1)


def anchor_rows(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, fingerprint) for all anchors that each fingerprint is compared at; an anchor's top bits name its block."""
    anchors, held = [], []
    for block, (first, size) in enumerate(blocks_of()):
        rows, found = anchors_within(_block(prints, first, size), size, 1 + distance // BLOCKS)
        anchors.append(found | np.uint64(block << 32))
        held.append(prints[rows])
    return np.concatenate(anchors), np.concatenate(held)


def pair_links(anchors: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All near pairs at the same anchor, of rows sorted by anchor.

    A pair meets at several anchors; it is taken in the first block where it is
    close, at the anchor next to the smaller fingerprint.
    """
    low, high, at = [], [], np.arange(len(anchors))
    for shift in range(1, len(anchors)):
        at = at[at + shift < len(anchors)]
        at = at[anchors[at] == anchors[at + shift]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
        a, b = np.minimum(prints[near], prints[near + shift]), np.maximum(prints[near], prints[near + shift])
        taken, block = np.zeros(len(a), dtype=bool), anchors[near] >> np.uint64(32) & np.uint64(3)
        free = np.ones(len(a), dtype=bool)
        for i, (first, size) in enumerate(blocks_of()):
            x, y = _block(a, first, size), _block(b, first, size)
            close = free & (np.bitwise_count(x ^ y) <= distance // BLOCKS)
            taken |= close & (block == i) & (home_anchor(x) == anchors[near] & np.uint64(0xFFFFFFFF))
            free &= ~close
        low.append(a[taken])
        high.append(b[taken])
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *low]), np.concatenate([none, *high])


def star_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For a large group: links from one fingerprint of each connected part to its others, not all pairs."""
    roots, members, waiting = [], [], prints
    while len(waiting):
        root, reached, waiting = waiting[0], [waiting[0]], waiting[1:]
        while reached and len(waiting):
            near = np.bitwise_count(waiting ^ reached.pop()) <= distance
            if near.any():
                members.append(waiting[near])
                roots.append(np.full(len(members[-1]), root))
                reached += members[-1].tolist()
                reached = [np.uint64(r) for r in reached]
                waiting = waiting[~near]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *roots]), np.concatenate([none, *members])


def _links(distance: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        size = np.diff(np.append(first, len(anchors)))
        small = np.repeat(size <= PAIRED, size)
        found = [pair_links(anchors[small], prints[small], distance)]
        found += [star_links(prints[a : a + n], distance) for a, n in zip(first, size) if n > PAIRED]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], schema=schema)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column(0).to_numpy().view(np.uint64)
            prints = batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
            if cut:
                held.append((anchors[:cut], prints[:cut]))
                yield compare(*(np.concatenate(side) for side in zip(*held)))
                held = []
            held.append((anchors[cut:], prints[cut:]))
        if held:
            yield compare(*(np.concatenate(side) for side in zip(*held)))
    return link


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect the distinct values of ``fingerprint`` as all pairs within ``distance`` bits do.

    An anchor with more than ``TILE`` fingerprints is compared in tiles, so no group grows with the data.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(values), 20_000):
                anchors, held = anchor_rows(values[start : start + 20_000], distance)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(held.view(np.int64))],
                                                 names=["anchor", "fingerprint"])

    placed = prints.select("fingerprint").mapInArrow(place, "anchor long, fingerprint long")
    dealt = tiled(placed, "anchor", "fingerprint", TILE).select(
        (F.col("anchor") + F.col("tile") * F.lit(1 << 34)).alias("anchor"), "fingerprint")
    parts = shuffle_parts(prints.sparkSession)
    return (dealt.repartition(parts, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(_links(distance), "a long, b long"))


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 4,
                          distance: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` of each row of ``df``.

    Two texts are linked when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest key reachable over links.  Rows with
    equal texts always share a component.  Null and wordless texts have
    fingerprint 0, linked like any other.  Rows with a null key take part in
    linking; a component whose keys are all null has a null id.
    """
    docs = stored(fingerprints(df.select(F.col(key), F.col(text)), length, text, [key]), "fingerprints")
    prints = stored(docs.groupBy("fingerprint").agg(F.min(key).alias("key")), "fingerprint-classes")
    named = lowest_keys(prints.withColumnRenamed("fingerprint", "id"), near_fingerprints(prints, distance))
    named = named.withColumnRenamed("id", "fingerprint")
    return docs.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def deduplicated(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``df`` with one row of each group of near duplicates: the one with the smallest ``key``.

    Keys are expected to be unique: of rows that share one, a single row stays,
    or none where the key has to go.  Rows with a null key cannot be named and all stay.
    """
    groups = stored(near_duplicate_groups(df, key, **options), "groups")
    dropped = stored(groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("key")).distinct(), "dropped-keys")
    repeated = stored(groups.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).count()
                      .filter("count > 1").select("key"), "repeated-keys")
    rows, place = numbered(df, key)
    shared = F.col(place) == F.col("key")
    kept = rows.join(dropped, shared, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, shared, "left_anti").unionAll(
            kept.join(repeated, shared, "left_semi").dropDuplicates([place]))
    return kept.toDF(*df.columns)
