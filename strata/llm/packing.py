"""Documents cut into token pieces and packed into as few training sequences as possible.

How pieces are packed depends on their lengths alone, and there are no more
lengths than a sequence has tokens.  So only the number of pieces of each length
goes to the driver, which plans kinds of sequences and how many there are of each.
Every piece then finds its place by its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.bpe import read_ranks
from strata.llm.storage import stored
from strata.llm.texts import numbered, text_chunks

# How the vocabulary's texts are split before their bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Lengths and how many pieces of each one sequence takes, and the number of such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(df: DataFrame, vocabulary: str, capacity: int = 1024, end: int = 2, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Each text's token ids and the id ``end``, in pieces of at most ``capacity`` ids; a row for each piece.

    Only longer documents are cut: all their pieces are full but the first, which
    takes what is left over.  ``piece`` counts from 0, ``start`` is the number of
    the document's ids before it, ``length`` the number of its own, and ``ids``
    has them as little-endian unsigned 32-bit numbers.  Null and empty texts have
    just the end.  Names of special tokens are encoded like any other text.
    ``vocabulary`` is a file of ranked byte strings on the driver; ``keep`` lists
    the columns of ``df`` to return, all by default; columns of the added names are
    replaced.
    """
    added = StructType.fromDDL("piece int, start long, length long, ids binary")
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    rows = df.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(names)], F.col(text).cast("binary").alias("text"))
    held = df.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(held.value)
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_chunks(texts):
                row, piece, start, length, ids = [], [], [], [], []
                for i, raw in enumerate(texts.slice(a, b - a).to_pylist(), a):
                    tokens = encoder.encode_to_numpy((raw or b"").decode("utf-8", "replace"), disallowed_special=())
                    tokens = np.append(tokens, end).astype("<u4")
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens), capacity), len(tokens)]
                    row += [i] * (len(cuts) - 1)
                    piece += range(len(cuts) - 1)
                    start += cuts[:-1]
                    length += np.diff(cuts).tolist()
                    ids += [tokens[x:y].tobytes() for x, y in zip(cuts, cuts[1:])]
                old = [c.take(pa.array(row, pa.int64())) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*old, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary())], names=[*batch.schema.names[:-1], *added.names])

    return rows.mapInArrow(cut, StructType([*rows.schema.fields[:-1], *added.fields])).toDF(*names, *added.names)


def dominant_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sequences that some best packing has, taken out of ``counts`` (the number of pieces by length).

    For a piece, a set of at most two others dominates if every other set that
    fits beside the piece can be cut up so that each part is no longer than a
    member of its own.  Swapping the parts for the members never costs a sequence, so
    the piece and that set are fixed together.  This is done for all pieces of
    a length at once, from the longest on, until no piece has such a set.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for long in range(capacity, 0, -1):
            while counts[long] and (others := _dominant(counts, long, capacity - long)) is not None:
                members, amounts = np.unique([long, *others], return_counts=True)
                times = int((counts[members] // amounts).min())
                counts[members] -= times * amounts
                fixed.append((tuple(zip(members.tolist(), amounts.tolist())), times))
                changed = True
    return fixed


def _dominant(counts: np.ndarray, long: int, room: int) -> list[int] | None:
    """The lengths that dominate all others beside one piece of length ``long``, or None."""
    left = counts[: room + 1].copy()
    if long <= room:
        left[long] -= 1
    fits = np.flatnonzero(left)
    if not len(fits):
        return []
    least = np.repeat(fits[:3], np.minimum(left[fits[:3]], 3))[:3].cumsum()
    best = int(fits[-1])
    if best == room or len(least) < 2 or least[1] > room:
        return [best]
    if len(least) == 3 and least[2] <= room:
        return None
    # Two more pieces fit, but never three.  Each length's longest partner, which may be as long as itself:
    left[best] -= 1
    second = np.flatnonzero(left[: room - best + 1])
    left[best] += 1
    partner = fits[np.maximum(np.searchsorted(fits, room - fits, side="right") - 1, 0)]
    pairs = (fits + partner <= room) & ((partner > fits) | (left[fits] > 1) & (partner == fits))
    if len(second):
        return [best, int(second[-1])] if not pairs.any() or second[-1] >= fits[pairs].max() else None
    return [best] if not pairs.any() or best >= (fits + partner)[pairs].max() else None


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pieces put, longest first, into the fullest sequence that still has room, all alike ones at once."""
    open_by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in range(length, capacity + 1):
            if not left:
                break
            each = room // length
            waiting = open_by_room[room]
            if room == capacity:
                waiting = [((), -(-left // each))]
            open_by_room[room] = []
            for members, times in waiting:
                full = min(times, left // each)
                some = min(left - full * each, each - 1) if times > full else 0
                for number, amount in ((full, each), (min(some, 1), some), (times - full - min(some, 1), 0)):
                    if number:
                        grown = (*members, (length, amount)) if amount else members
                        open_by_room[room - amount * length].append((grown, number))
                left -= full * each + some
    return [pattern for waiting in open_by_room for pattern in waiting]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Kinds of sequences that hold ``counts[n]`` pieces of each length n, and how many of each there are."""
    counts = counts.copy()
    return dominant_sets(counts, capacity) + best_fit(counts, capacity)


def _places(patterns: list[Pattern], capacity: int) -> np.ndarray:
    """For each pattern and length: the length, the first piece, the number of sequences, the first of them, the offset."""
    taken, sequence, places = [0] * (capacity + 1), 0, []
    for members, times in patterns:
        offset = 0
        for length, amount in members:
            places.append((length, taken[length], times, sequence, offset))
            taken[length] += times * amount
            offset += length * amount
        sequence += times
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T


def packed(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies when they fill as few sequences as possible.

    Sequences have room for ``capacity`` tokens and are filled from offset 0
    without gaps.  First, sets of pieces that some best packing has are fixed; the
    rest goes, longest first, where it fits best.  All lengths must be
    from 1 to ``capacity``.  Columns named like the added ones are replaced.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows, size = numbered(pieces.select(*names), length)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of a row's number tell the task that wrote it.
    rows = rows.withColumn("part", F.shiftright("row", 33))
    counts = stored(rows.groupBy("part", size).agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    if counts.filter(F.col(size).isNull() | ~F.col(size).between(1, capacity)).limit(1).count():
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    known = np.zeros(capacity + 1, dtype=np.int64)
    for n, many in counts.groupBy(size).agg(F.sum("n")).collect():
        known[n] = many
    places = _places(plan_sequences(known, capacity), capacity)

    earlier = Window.partitionBy(size).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", size, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part", size).orderBy("row")) - 1
    ranked = rows.join(before, ["part", size]).select(*[f"_{i}" for i in range(len(names))], (F.col("before") + nth).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[0] << 44 | places[1]
        for batch in batches:
            lengths, nth = batch.column(size).to_numpy().astype(np.int64), batch.column("nth").to_numpy()
            _, first, times, sequence, offset = places[:, np.searchsorted(keys, lengths << 44 | nth, side="right") - 1]
            layer, which = np.divmod(nth - first, times)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + which), pa.array(offset + layer * lengths)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = [*ranked.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType(fields)).toDF(*names, "sequence_id", "offset")
