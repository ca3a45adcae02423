"""Words that often follow each other, counted for every length at once in cyclic scans of a corpus.

The corpus is dealt into shards, and each scan reads the next shard, starting
over after the last one.  A phrase becomes active once both phrases that lack its
first or last word have been seen often enough; from the next scan on its
occurrences are counted, until every shard has had its turn.  Longer phrases
so start while shorter ones are still being counted, and rare ones never do.

When a phrase became active is kept in a table of fixed size, by a hash of its
words.  Two phrases that share an entry may start one of them too early, which costs time
but no count: each is still counted through one full cycle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import remove, replacing, stored
from strata.llm.texts import CHUNK_BYTES, text_chunks
from strata.operators.skew import shuffle_parts
from strata.session import work_dir

# Stands before each stretch of words that no phrase leaves; no UTF-8 text has this byte.
MARK = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", MARK * 10)

SHARDS = 3
# Entries in the table of active phrases; a larger one lets fewer rare phrases start in a very large corpus.
ENTRIES = 1 << 24
NEVER = 255
# Different phrases that a task gathers before it hands them on.
GATHERED = 1 << 21

BLOCK = "bucket int, words binary, since binary, n binary, reached array<int>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """A language and words of its texts in lower case, about a megabyte at a time, with a mark before each stretch."""
    for batch in batches:
        texts, languages = batch.column("text"), batch.column("lang")
        for a, b in text_chunks(texts):
            of: dict[str, list[bytes]] = defaultdict(list)
            for language, raw in zip(languages.slice(a, b - a).to_pylist(), texts.slice(a, b - a).to_pylist()):
                of[language].append(raw)
            for language, raws in of.items():
                joined = MARK.join([b"", *raws]).lower().translate(ENDS)
                start = 0
                while start < len(joined):
                    stop = joined.find(MARK, start + CHUNK_BYTES)
                    stop = len(joined) if stop < 0 else stop
                    yield language, joined[start:stop].replace(MARK, b" \xff ").split()
                    start = stop


def _numbers(language: str, words: list[bytes], seed: int) -> np.ndarray:
    """A 64-bit number for each word of a language; 0 stands for no word."""
    own = xxhash.xxh64_intdigest(language.encode(), seed)
    return np.array([xxhash.xxh64_intdigest(w, own) or 1 for w in words], dtype=np.uint64).view(np.int64)


def _entry(words: np.ndarray) -> np.ndarray:
    """The table entries of phrases given as rows of word numbers, one row for each place."""
    return reduce(np.bitwise_xor, [row >> i for i, row in enumerate(words)]) & (ENTRIES - 1)


def _summed(words: np.ndarray, since: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different phrase once, with the sum of its counts."""
    if not len(n):
        return words, since, n
    factors = np.random.Generator(np.random.PCG64(3)).integers(0, 2**64, len(words), dtype=np.uint64) | np.uint64(1)
    mixed = (words.view(np.uint64) * factors[:, None]).sum(axis=0, dtype=np.uint64)
    order = np.argsort(mixed)
    ordered, mixed = words[:, order], mixed[order]
    new = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    if (new & (mixed[1:] == mixed[:-1])).any():
        order = np.lexsort(words)
        ordered = words[:, order]
        new = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    first = np.flatnonzero(np.append(True, new))
    return ordered[:, first], since[order[first]], np.add.reduceat(n[order], first)


def _count_words(documents: DataFrame, seed: int) -> DataFrame:
    """``lang, word, h, n``: how often each word occurs, in parts that are still to be summed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for language, counts in found.items():
                counts.pop(MARK, None)
                words = list(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(words), pa.string()), pa.array(words, pa.binary()).view(pa.string()),
                     pa.array(_numbers(language, words, seed), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                    names=["lang", "word", "h", "n"])
            found.clear()

        for language, words in _stretches(batches):
            found[language].update(words)
            if sum(map(len, found.values())) > GATHERED:
                yield from rows()
        yield from rows()

    return documents.mapInArrow(run, "lang string, word string, h long, n long")


def _count_phrases(documents: DataFrame, active_since, scan: int, shards: int, longest: int, buckets: int, seed: int
                   ) -> DataFrame:
    """Blocks of active phrases with their counts in these documents, in parts that are still to be summed."""
    def occurring(language: str, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        seen: dict[bytes, int] = {}
        first = np.fromiter(map(seen.setdefault, words, count()), dtype=np.int64, count=len(words))
        code = (np.cumsum(first == np.arange(len(words))) - 1)[first]
        number = _numbers(language, list(seen), seed)[code]
        broken, entry = code == 0, number
        for length in range(2, longest + 1):
            since = np.where(broken, NEVER, active_since.value[entry & (ENTRIES - 1)]).astype(np.int16)
            since = np.maximum(since[:-1], since[1:])
            at = np.flatnonzero((since <= scan) & (since > scan - shards))
            if len(at):
                phrase = code[at]
                for i in range(1, length):
                    if int(phrase.max()) * len(seen) >= 2**62:
                        phrase = np.unique(phrase, return_inverse=True)[1]
                    phrase = phrase * len(seen) + code[at + i]
                _, some, n = np.unique(phrase, return_index=True, return_counts=True)
                found = np.zeros((longest, len(some)), dtype=np.int64)
                for i in range(length):
                    found[i] = number[at[some] + i]
                yield found, since[at[some]].astype(np.uint8), n.astype(np.int64)
            broken = broken[:-1] | (code[length - 1 :] == 0)
            entry = entry[:-1] ^ number[length - 1 :] >> length - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return _summed(*(np.concatenate(part, axis=-1) for part in zip(*held)))

        def blocks() -> Iterator[pa.RecordBatch]:
            words, since, n = joined()
            bucket = (reduce(np.bitwise_xor, words).view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
            for i, (a, b) in enumerate(zip([0, *ends], ends)):
                if b > a:
                    yield _block(i, words[:, order[a:b]], since[order[a:b]], n[order[a:b]])

        size = 0
        for language, words in _stretches(batches):
            for part in occurring(language, words):
                held.append(part)
                size += len(part[2])
            if size > GATHERED:
                held[:] = [joined()]
                size = len(held[0][2])
                if size > GATHERED // 2:
                    yield from blocks()
                    held.clear()
                    size = 0
        if held:
            yield from blocks()

    return documents.mapInArrow(run, BLOCK)


def _block(bucket: int, words: np.ndarray, since: np.ndarray, n: np.ndarray, reached: np.ndarray | tuple = ()) -> pa.RecordBatch:
    columns = [pa.array([x.tobytes()], pa.binary()) for x in (words, since, n)]
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *columns, pa.array([reached], pa.list_(pa.int32()))],
                                      names=["bucket", "words", "since", "n", "reached"])


def _phrases(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases in blocks: the numbers of their words, the scan that they are active since, and their counts."""
    for words, since, n in zip(*(batch.column(c).to_pylist() for c in ("words", "since", "n"))):
        yield (np.frombuffer(words, np.int64).reshape(longest, -1), np.frombuffer(since, np.uint8), np.frombuffer(n, np.int64))


def _sum_phrases(blocks: DataFrame, active_since, scan: int, shards: int, longest: int, least: int, buckets: int) -> DataFrame:
    """One block for each bucket, less the phrases that turned out rare, and the entries of those newly found to be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], 0
        for batch in batches:
            held += _phrases(batch, longest)
            bucket = batch.column("bucket")[0].as_py() if batch.num_rows else bucket
        if held:
            words, since, n = _summed(*(np.concatenate(part, axis=-1) for part in zip(*held)))
            frequent = n >= least
            kept = frequent | (since.astype(np.int16) > scan - shards + 1)
            entries = np.unique(_entry(words[:, frequent & (words[-1] == 0)]))
            yield _block(bucket, words[:, kept], since[kept], n[kept], entries[active_since.value[entries] == NEVER])

    return blocks.repartitionById(buckets, "bucket").mapInArrow(run, BLOCK)


def _activate(active_since: np.ndarray, entries: DataFrame, scan: int) -> None:
    """Mark the ``entry`` numbers as active from ``scan`` on, unless they are already; they come as bitmaps of fixed size."""
    place = F.col("entry").cast("long") + 1
    maps = entries.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    for part, bits in maps:
        at = (part - 1) * 8 * len(bits) + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        active_since[at[active_since[at] == NEVER]] = scan


def count_phrases(documents: DataFrame, longest: int, least: int, shards: int = SHARDS, seed: int = 0
                  ) -> tuple[DataFrame, DataFrame]:
    """All words (``lang, word, h, n``), and the phrases of two or more that occur ``least`` times (``w0, w1, ..., n``).

    ``documents`` has ``lang`` and ``text`` without nulls.  Phrases list the numbers ``h`` of
    their words, 0 beyond the last.  The corpus, the counts so far and the words
    so far are kept in the shared work folder; earlier counts are deleted as soon
    as later ones are written.
    """
    if longest < 2 or shards < 2 or longest * shards >= NEVER:
        raise ValueError("phrases have two words at least, there are two shards at least, and scans are numbered up to 254")
    spark, buckets = documents.sparkSession, shuffle_parts(documents.sparkSession)
    corpus = work_dir(spark, "corpus-shards")
    dealt = documents.select("lang", F.col("text").cast("binary").alias("text"),
                             (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(corpus)
    dealt = spark.read.schema(dealt.schema).parquet(corpus)
    active_since = np.full(ENTRIES, NEVER, dtype=np.uint8)
    words = phrases = word_folder = phrase_folder = None
    scan = last = 0
    while scan < last + shards:
        shard = dealt.filter(F.col("shard") == scan % shards).select("lang", "text")
        if scan:
            held = spark.sparkContext.broadcast(active_since)
            found = _count_phrases(shard, held, scan, shards, longest, buckets, seed)
            found = _sum_phrases(found if phrases is None else found.unionAll(phrases), held, scan, shards, longest, least, buckets)
            phrases, phrase_folder = replacing(found, "phrases", phrase_folder)
            held.unpersist()
            _activate(active_since, phrases.select(F.explode("reached").alias("entry")), scan + 1)
        if scan < shards:
            found = _count_words(shard, seed)
            found = (found if words is None else found.unionAll(words)).groupBy("lang", "word", "h").agg(F.sum("n").alias("n"))
            words, word_folder = replacing(found, "words", word_folder)
            _activate(active_since, words.filter(F.col("n") >= least).select(
                F.col("h").bitwiseAND(F.lit(ENTRIES - 1)).alias("entry")), scan + 1)
        scan += 1
        last = int(active_since[active_since != NEVER].max(initial=0))
    remove(spark, corpus)
    if not words.groupBy("h").count().filter("count > 1").isEmpty():
        return count_phrases(documents, longest, least, shards, seed + 1)  # two words had the same number

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, _, n in _phrases(batch, longest):
                yield pa.RecordBatch.from_arrays([*map(pa.array, numbers[:, n >= least]), pa.array(n[n >= least])],
                                                 names=[*[f"w{i}" for i in range(longest)], "n"])

    columns = ", ".join(f"w{i} long" for i in range(longest))
    return words, stored(phrases.mapInArrow(rows, f"{columns}, n long"), "frequent-phrases")


def find_phrases(df: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10,
                 share: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words most belong together, best first.

    Texts are split at the signs ``.,;:!?`` and line ends, and then at blanks
    and tabs into words; A-Z count as lower case.  Phrases have from two to ``longest`` words,
    occur at least ``least`` times within such stretches, overlaps included, and lie in no
    longer phrase that occurs at least ``share`` percent as often.

    Cutting a phrase in two compares its count ``a`` with those of the parts, ``l`` and ``r``:
    ``score`` is a million times a*a/(l*r), rounded down.  The cut with the lowest score counts, on a
    tie the one after the fewest words.  ``n`` is the number of words in the language.  Each
    language's first ``top`` phrases by score, count and text are returned, with their ``rank``.

    Null texts are empty; rows with a null language form the language ``und``.  Rows may repeat
    and count each time.  Other columns are ignored.
    """
    documents = df.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"),
                          F.coalesce(F.col(text), F.lit("")).alias("text"))
    words, phrases = count_phrases(documents, longest, least)
    keys = [f"w{i}" for i in range(longest)]
    known = phrases.unionAll(words.filter(F.col("n") >= least).select(
        F.col("h").alias("w0"), *[F.lit(0).cast("long").alias(k) for k in keys[1:]], "n"))

    def part(first: Column | int, size: Column) -> Column:
        """``size`` words of a phrase from number ``first`` on, filled up with zeros."""
        words = F.slice(F.array(*keys), first + F.lit(1), size)
        return F.slice(F.concat(words, F.array_repeat(F.lit(0).cast("long"), longest)), 1, longest)

    size = F.lit(longest) - sum(((F.col(k) == 0).cast("int") for k in keys), F.lit(0))
    counted = known.select(F.array(*keys).alias("key"), F.col("n").alias("times"))
    cuts = phrases.select("*", size.alias("size")).select(
        *keys, "n", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(F.array(*keys).alias("phrase"), F.col("n").alias("a"), "cut", part(F.lit(0), F.col("cut")).alias("left"),
                       part(F.col("cut"), F.col("size") - F.col("cut")).alias("right"))
    cuts = (cuts.join(counted.select(F.col("key").alias("left"), F.col("times").alias("l")), "left")
            .join(counted.select(F.col("key").alias("right"), F.col("times").alias("r")), "right"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    around = phrases.select("*", size.alias("size")).filter("size > 2")
    inner = F.explode(F.array(part(F.lit(0), F.col("size") - 1), part(F.lit(1), F.col("size") - 1)))
    around = around.select(inner.alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    kept = (scored.join(around, "phrase", "left").filter(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))
            .select("phrase", "a", "best.l", "best.r", "best.score"))

    frequent = words.filter(F.col("n") >= least)
    for i in range(longest):
        word = frequent.select(F.col("h"), F.col("word").alias(f"t{i}"), *["lang"] * (i == 0))
        number = F.get("phrase", F.lit(i))
        # Shorter phrases have no such word; they look for different numbers, so that they spread over all tasks.
        wanted = F.when(number != 0, number).otherwise(F.xxhash64("phrase"))
        kept = kept.join(word, (wanted == F.col("h")) & (number != 0), "left" if i else "inner").drop("h")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    named = kept.select("lang", F.concat_ws(" ", *[f"t{i}" for i in range(longest)]).alias("phrase"), "a", "l", "r", "score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
