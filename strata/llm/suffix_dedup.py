"""Passages that repeat anywhere in a corpus, found with suffix arrays and cut out.

Equal strings of ``length`` bytes have the same anchor: the place of their
lowest-hashed piece of 32 bytes.  So the strings around each anchor (its
context) need comparison only with those around anchors of the same piece.
Contexts that are equal as a whole repeat altogether.  Contexts that share just
the anchor's piece are brought together, and a suffix array over them tells
which of their strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.storage import stored
from strata.llm.suffix_sort import sort_suffixes
from strata.llm.texts import text_chunks
from strata.operators.skew import shuffle_parts

PIECE = 32
# Contexts around one piece that are sorted in one group; beyond that their strings are counted by hash.
SORTED_TOGETHER = 4096
# Bytes of contexts in one suffix array.
ARRAY_BYTES = 1 << 21


@lru_cache(maxsize=1)
def _numbers() -> tuple[np.ndarray, np.ndarray]:
    """Fixed random numbers: one for each byte, and an odd factor for each doubling."""
    random = np.random.Generator(np.random.PCG64(7))
    return (random.integers(0, 2**64, 256, dtype=np.uint64), random.integers(0, 2**64, 8, dtype=np.uint64) | np.uint64(1))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def contexts(text: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For texts laid end to end: of each anchor the hash of its piece, the hash of its context, start and size.

    A context spans all strings of ``length`` bytes with that anchor; every such
    string of every text lies in exactly one.
    """
    none = np.zeros(0, dtype=np.int64)
    long = ends - begins >= length
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    byte, factors = _numbers()
    hashes = {1: byte[text]}
    for i in range(7):
        size, one = 1 << i, hashes[1 << i]
        hashes[2 * size] = one[: len(one) - size] * factors[i] + one[size:]
        if size not in (32,):
            del hashes[size]
    piece = mixed(hashes[PIECE])
    # The lowest hash in sight and its place, as one number; the leftmost wins a tie.
    low = piece & np.uint64(0xFFFFFFFF00000000) | np.arange(len(piece), dtype=np.uint64)
    span, reach = length - PIECE + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[: len(low) - reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    count = ends - begins - length + 1
    firsts = np.cumsum(count) - count
    starts = np.arange(count.sum()) + np.repeat(begins - firsts, count)
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, anchor[1:] != anchor[:-1])
    new[firsts] = True
    cut = np.flatnonzero(new)
    start, anchor = starts[cut], anchor[cut]
    size = np.diff(np.append(cut, len(starts))) - 1 + length
    whole = hashes[128]
    mix = mixed(((anchor - start) << 32 | size).astype(np.uint64) * factors[4])
    # Contexts have at most 2 * length - PIECE bytes; the last pieces of shorter ones fall together.
    for skip in range(0, 2 * length - PIECE, 128):
        mix = mixed(mix * factors[1] + whole[start + np.minimum(skip, size - 128)])
    return piece[anchor], mix, start, size


def repeated_strings(parts: list[bytes], many: np.ndarray, length: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Of each context the first and last place where a string begins that also begins elsewhere; -1 if none does.

    ``many`` tells contexts that occur more than once.
    """
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join([*parts, bytes(length + 16)]), dtype=np.uint8)
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(parts)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    order, equal = sort_suffixes(text, begins[owner] + place, length)
    weight = np.bincount(equal, 1 + many[owner[order]], len(order))
    again = order[weight[equal] > 1]
    first, last = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), -1, dtype=np.int64)
    np.minimum.at(first, owner[again], place[again])
    np.maximum.at(last, owner[again], place[again])
    return np.where(last < 0, -1, first), last


def _anchors(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_chunks(batch.column("text")):
                texts = [t or b"" for t in batch.column("text").slice(a, b - a).to_pylist()]
                ends = np.cumsum([len(t) for t in texts])
                begins = np.append(0, ends[:-1])
                buffer = np.frombuffer(b"".join([*texts, bytes(256)]), dtype=np.uint8)
                piece, whole, start, size = contexts(buffer, begins, ends, length)
                doc = np.searchsorted(ends, start, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece.view(np.int64)), pa.array(whole.view(np.int64)),
                     batch.column("id").slice(a, b - a).take(pa.array(doc)),
                     pa.array((start - begins[doc]).astype(np.int32)), pa.array(size.astype(np.int32))],
                    names=["piece", "context", "id", "start", "size"])

    return documents.mapInArrow(find, "piece long, context long, id long, start int, size int")


def _sorted_contexts(rows: DataFrame, length: int) -> DataFrame:
    """``context, first, last`` for contexts with a string that also begins in another one of the same piece."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def repeats() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            first, last = repeated_strings(
                table.column("bytes").to_pylist(), table.column("copies").to_numpy() > 1, length)
            some = pa.array(np.flatnonzero(last >= 0))
            return pa.RecordBatch.from_arrays(
                [table.column("context").combine_chunks().take(some), pa.array(first.astype(np.int32)).take(some),
                 pa.array(last.astype(np.int32)).take(some)], names=["context", "first", "last"])

        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            piece = batch.column("piece").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, piece[1:] != piece[:-1])), len(piece)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                if size > ARRAY_BYTES and held[-1].column("piece")[-1].as_py() != piece[a]:
                    yield repeats()
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += (b - a) * 2 * length
        if held:
            yield repeats()

    parts = shuffle_parts(rows.sparkSession)
    return (rows.select("piece", "context", "copies", "bytes").repartition(parts, "piece").sortWithinPartitions("piece")
            .mapInArrow(sort, "context long, first int, last int"))


def _counted_contexts(rows: DataFrame, length: int) -> DataFrame:
    """The same for pieces with so many contexts that no task should hold them: every string is counted by its hash."""
    place = F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("place")
    strings = stored(rows.select("context", "copies", "bytes", place).select(
        "context", "copies", "place", F.xxhash64(F.substring("bytes", F.col("place") + 1, F.lit(length))).alias("string")), "strings")
    again = stored(strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1").select("string"), "strings-again")
    return (strings.join(again, "string").groupBy("context")
            .agg(F.min("place").alias("first"), F.max("place").alias("last")))


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """``id, start, end`` of the bytes in ``documents`` (``id, text``) covered by strings that begin elsewhere too."""
    anchors = stored(_anchors(documents, length), "anchors")
    kinds = stored(anchors.groupBy("piece", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "size")).alias("at")), "contexts")
    pieces = stored(kinds.groupBy("piece").count().filter("count > 1"), "pieces")
    asked = stored(kinds.join(pieces, "piece").select("piece", "context", "copies", "count", "at.*"), "asked-contexts")
    wanted = asked.groupBy("id").agg(F.collect_list(F.struct("piece", "context", "copies", "count", "start", "size")).alias("all"))
    cut = stored(documents.join(wanted, "id").select("text", F.explode("all").alias("c")).select(
        "c.*", F.substring("text", F.col("c.start") + 1, F.col("c.size")).alias("bytes")), "context-bytes")
    partly = _sorted_contexts(cut.filter(F.col("count") <= SORTED_TOGETHER), length).unionAll(
        _counted_contexts(cut.filter(F.col("count") > SORTED_TOGETHER), length))
    whole = kinds.filter("copies > 1").select("context", F.lit(0).alias("first"), (F.col("at.size") - length).alias("last"))
    found = stored(whole.unionAll(partly).groupBy("context").agg(F.min("first").alias("first"), F.max("last").alias("last")),
                   "repeated-contexts")
    return anchors.join(found, "context").select(
        "id", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``key, n_bytes, removed, kept`` of each row: its text less every byte in a repeated string of ``length`` bytes.

    A string repeats if it also begins anywhere else, in the same text or
    another; overlaps count, and strings are judged on the texts as they are.
    ``removed`` lists the runs taken out, as byte offsets, end exclusive, and
    ``kept`` has the remaining UTF-8 bytes, which need not be whole characters.
    Texts are told apart by their keys and a 64-bit hash; rows equal in both are
    repeats of each other.  Null texts count as empty, and empty ones stay so.
    ``length`` must be 128 or more.
    """
    if length < 128:
        raise ValueError("strings shorter than 128 bytes are not supported")
    value = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    documents = df.select(F.col(key).alias("key"), value.alias("text"), F.xxhash64(F.col(key), value).alias("id"))
    spans = stored(repeated_spans(documents.select("id", "text"), length)
                   .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            runs, kept = [], []
            for raw, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                merged: list[dict] = []
                for span in found or []:
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *(edge for span in merged for edge in (span["start"], span["end"])), len(raw)]
                runs.append(merged)
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()),
                 pa.array(runs, pa.list_(run)), pa.array(kept, pa.binary())], names=[key, "n_bytes", "removed", "kept"])

    fields = StructType([StructField(key, df.schema[key].dataType), *StructType.fromDDL(
        "n_bytes long, removed array<struct<start:int,end:int>>").fields, StructField("kept", BinaryType())])
    return documents.join(spans, "id", "left").select("key", "text", "spans").mapInArrow(cut, fields)
