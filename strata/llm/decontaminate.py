"""Benchmark passages in training documents, found with suffix arrays of the documents.

Each batch of documents is a shard with a suffix array over its words.  Every
suffix of every benchmark passage is looked up in it by binary search, which
gives the places where the documents repeat the passage.  Only suffixes that
could match are put in the array: those where at least as many benchmark words
follow each other as the shortest passage piece starting there has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import numbered, with_text_columns

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
# Benchmark words looked up in one pass over the documents, and so held by each worker.
WORDS_PER_PASS = 2_000_000
NEVER = 2**31 - 1
FOUND = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Passages:
    """Pieces of benchmark passages to look for."""

    numbers: dict[bytes, int]  # of the benchmark's words, from 1
    pieces: np.ndarray  # a row of word numbers for each piece, zero beyond its size
    sizes: np.ndarray
    owners: list[list[str]]  # ids of the passages that hold each piece
    least: np.ndarray  # by word number, the size of the shortest piece that starts with the word


def cut_passages(items: list[tuple[str | None, bytes]], window: int) -> Passages:
    """All runs of ``window`` words of each passage; a shorter passage is one piece as a whole."""
    numbers: dict[bytes, int] = {}
    pieces: dict[tuple[int, ...], set[str]] = {}
    for name, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for start in range(max(1, len(ids) - window + 1) if ids else 0):
            pieces.setdefault(tuple(ids[start : start + window]), set()).update([] if name is None else [name])
    table = np.zeros((len(pieces), window), dtype=np.uint32)
    least = np.full(len(numbers) + 1, NEVER, dtype=np.int64)
    for row, piece in enumerate(pieces):
        table[row, : len(piece)] = piece
        least[piece[0]] = min(least[piece[0]], len(piece))
    return Passages(numbers, table, np.array([len(p) for p in pieces], dtype=np.int64),
                    [sorted(o) for o in pieces.values()], least)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{rows.shape[1] * 4}").ravel()


def suffix_matches(words: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` where a piece starts, and the row of that piece.

    ``words`` holds word numbers, zero for other words and between documents.
    """
    window, place = passages.pieces.shape[1], np.arange(len(words), dtype=np.int64)
    stop = np.minimum.accumulate(np.where(words == 0, place, len(words))[::-1])[::-1]
    starts = place[stop - place >= passages.least[words]]
    padded = np.concatenate([words, np.zeros(window, dtype=words.dtype)])
    suffixes = _sortable(padded[starts[:, None] + np.arange(window)])
    order = np.argsort(suffixes, kind="stable")
    array, ordered = starts[order], suffixes[order]
    beyond = np.arange(window) >= passages.sizes[:, None]
    low = np.searchsorted(ordered, _sortable(passages.pieces), side="left")
    high = np.searchsorted(ordered, _sortable(np.where(beyond, 2**32 - 1, passages.pieces)), side="right")
    found = high - low
    within = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    return array[np.repeat(low, found) + within], np.repeat(np.arange(len(found)), found)


def overlaps(texts: list[bytes], passages: Passages) -> list[pa.Array]:
    """Per text the columns of ``FOUND``."""
    number, ids, counts = passages.numbers.get, [], []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        ids += [np.fromiter(map(number, words, [0] * len(words)), np.int64, len(words)), np.zeros(1, np.int64)]
    begin = np.concatenate([[0], np.cumsum(np.array(counts) + 1)])
    places, piece = suffix_matches(np.concatenate(ids), passages)
    change = (np.bincount(places, minlength=begin[-1] + 1)
              - np.bincount(places + passages.sizes[piece], minlength=begin[-1] + 1))
    edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    spans, hit, items = [[] for _ in texts], [0] * len(texts), [set() for _ in texts]
    for doc, a, b in zip((np.searchsorted(begin, starts, side="right") - 1).tolist(), starts.tolist(), ends.tolist()):
        spans[doc].append({"start": a - int(begin[doc]), "end": b - int(begin[doc])})
        hit[doc] += b - a
    pairs = np.unique((np.searchsorted(begin, places, side="right") - 1) * len(passages.sizes) + piece)
    for doc, row in zip((pairs // len(passages.sizes)).tolist(), (pairs % len(passages.sizes)).tolist()):
        items[doc].update(passages.owners[row])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return [pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), pa.array(spans, pa.list_(span)),
            pa.array([sorted(i) for i in items], pa.list_(pa.string()))]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the benchmark passages that each repeats.

    Added columns, which replace any of the same name: ``n_words``; ``n_hit``,
    the words inside a repeated run of ``window`` benchmark words (a shorter
    passage counts as a whole); ``spans``, those words as word positions, end
    exclusive; ``items``, the distinct ids of the passages found, as sorted
    strings.  Null and wordless texts have no words, and wordless passages are
    never found.  A passage without an id marks words but is not in ``items``.
    ``keep`` lists the document columns to return, all by default.

    Documents are neither shuffled nor gathered.  Workers hold the passages,
    ``WORDS_PER_PASS`` words at a time: a larger benchmark takes several passes,
    whose findings are then joined per document.
    """
    parts, part, size = [], [], 0
    for name, passage in benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")
                                          ).toLocalIterator():
        part.append((name, bytes(passage or b"")))
        size += len(words_of(part[-1][1]))
        if size >= WORDS_PER_PASS:
            parts, part, size = [*parts, part], [], 0
    keep = [c for c in (keep or documents.columns) if c not in {"n_words", "n_hit", "spans", "items"}]
    found = documents
    for i, part in enumerate([*parts, part]):
        held = documents.sparkSession.sparkContext.broadcast(cut_passages(part, window))
        last = i == len(parts)
        before = [] if i == 0 else ["_spans", "_items"]
        carried = [*dict.fromkeys([*keep, *([] if last else [text])])]
        found = with_text_columns(found, text, FOUND, lambda texts, held=held: overlaps(texts, held.value),
                                  [*carried, *before])
        if before:
            found = found.withColumns({
                "spans": _merged(F.concat("_spans", "spans")),
                "items": F.array_sort(F.array_union("_items", "items"))}).drop(*before)
            found = found.withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"),
                                                          lambda n, s: n + s["end"] - s["start"]))
        if not last:
            found = found.withColumnsRenamed({"spans": "_spans", "items": "_items"})
    return found


def _merged(spans):
    """Overlapping and touching spans as one."""
    longer = lambda done, x: F.struct(F.element_at(done, -1)["start"].alias("start"),
                                      F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))
    return F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, x: F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= x["start"]),
                               F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer(done, x))))
        .otherwise(F.concat(done, F.array(x))))


def decontaminated(documents: DataFrame, benchmark: DataFrame, one_in: int = 20, text: str = "text",
                   window: int = 13) -> DataFrame:
    """``documents`` without those where benchmark passages cover one word in ``one_in`` or more.

    All columns and all other rows, null and empty texts among them, stay as they are.
    """
    rows, text = numbered(documents, text)
    clean = (F.col("n_hit") == 0) | (one_in * F.col("n_hit") < F.col("n_words"))
    return find_passages(rows, benchmark, window, text).filter(clean).select(rows.columns).toDF(*documents.columns)
