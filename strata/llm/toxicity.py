"""Toxicity of documents by class-conditional Kneser-Ney models of how words are spelled.

One model is learnt from toxic and one from ordinary documents.  Both predict
each byte of a word from the five before it and fall back on the same
continuation counts of shorter contexts, so a rare expression is judged by its
parts, and what neither model knows counts for neither.  A word's score is the
toxic minus the ordinary log-likelihood per byte; a document is as toxic as its
most telling words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.decontaminate import words_of
from strata.llm.storage import stored
from strata.llm.texts import numbered, text_chunks, with_text_columns

ORDER = 6
DISCOUNT = 0.75
# Toxic documents that are kept back to turn scores into chances, at most, and twice as many ordinary ones.
SAMPLE = 800
# Word scores a worker remembers; it starts afresh beyond that.
REMEMBERED = 300_000


def spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes that ends in a word or right after it, as a number, and how many each word has."""
    pad = b"\0" * (ORDER - 1)
    text = np.frombuffer(pad.join([b"", *words, b""]), dtype=np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words], dtype=np.int64) + 1
    firsts = np.cumsum(sizes + ORDER - 2) - (sizes + ORDER - 2)
    at = np.arange(sizes.sum()) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)
    runs = np.zeros(len(at), dtype=np.int64)
    for i in range(ORDER):
        runs = runs << 8 | text[at + i]
    return runs, sizes


def _by_context(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted contexts, each run's place among them, and by context the total and the number of runs seen."""
    contexts, place = np.unique(runs >> 8, return_inverse=True)
    return (contexts, place, np.bincount(place, counts, len(contexts)),
            np.bincount(place, counts > 0, len(contexts)))


def continuation_chances(runs: np.ndarray) -> np.ndarray:
    """Kneser-Ney chance of each run's last byte after its shorter contexts, from distinct runs alone."""
    levels, longer = [], np.unique(runs)
    for size in range(ORDER - 1, 0, -1):
        longer, seen = np.unique(longer & ((1 << 8 * size) - 1), return_counts=True)
        levels.append((size, longer, seen))
    shorter, chance = np.zeros(1, dtype=np.int64), np.full(1, 1 / 256)
    for size, known, seen in reversed(levels):
        _, place, total, kinds = _by_context(known, seen)
        back = chance[np.searchsorted(shorter, known & ((1 << 8 * (size - 1)) - 1))] if size > 1 else chance[0]
        chance = (seen - DISCOUNT + DISCOUNT * kinds[place] * back) / total[place]
        shorter = known
    return chance[np.searchsorted(shorter, runs & ((1 << 8 * (ORDER - 1)) - 1))]


@dataclass
class SpellingModel:
    """Toxic minus ordinary log-likelihood of a byte: by run, or by context for bytes new to it, else 0."""

    runs: np.ndarray
    run_scores: np.ndarray
    contexts: np.ndarray
    context_scores: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    known: dict[bytes, float] = field(default_factory=dict, repr=False)  # scores of words met so far

    def score(self, words: list[bytes]) -> np.ndarray:
        """Score per byte of each word; two more bytes count for all, so that short ones need more evidence."""
        runs, sizes = spelling(words)
        scores = _lookup(self.contexts, self.context_scores, runs >> 8, 0.0)
        scores = _lookup(self.runs, self.run_scores, runs, scores)
        return np.add.reduceat(scores, np.cumsum(sizes) - sizes) / (sizes + 2) if len(words) else scores


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def fit_spelling(runs: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> SpellingModel:
    """The model of sorted distinct ``runs`` and how often each class has them."""
    back, logs = continuation_chances(runs), []
    contexts = np.zeros(0, dtype=np.int64)
    for counts in (toxic, ordinary):
        contexts, place, total, kinds = _by_context(runs, counts)
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[place]
        logs.append((np.log(own + rest[place] * back), np.log(rest)))
    return SpellingModel(runs, logs[0][0] - logs[1][0], contexts, logs[0][1] - logs[1][1])


def most_telling(texts: list[bytes], model: SpellingModel) -> np.ndarray:
    """The highest word score of each text, at least 0."""
    vocabularies, known = [set(words_of(t)) for t in texts], model.known
    new = [w for w in set().union(*vocabularies) if w not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = list(set().union(*vocabularies))
    for start in range(0, len(new), 100_000):
        some = new[start : start + 100_000]
        known.update(zip(some, model.score(some).tolist()))
    return np.array([max(map(known.__getitem__, v), default=0.0) for v in vocabularies]).clip(0)


def fit_logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of being toxic, both classes weighing the same."""
    many, few = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    weight = np.where(toxic, 0.5 / few, 0.5 / many)
    target = np.where(toxic, (few + 1) / (few + 2), 1 / (many + 2))
    x, theta = np.stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-theta @ x))
        slope = x @ (weight * (chance - target)) + 1e-6 * theta
        theta = theta - np.linalg.solve((x * (weight * chance * (1 - chance))) @ x.T + 1e-6 * np.eye(2), slope)
    return float(theta[0]), float(theta[1])


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and ordinary documents the words with each run stand."""
    for batch in batches:
        documents = Counter(), Counter()
        for start, stop in text_chunks(batch.column(0)):
            rows = batch.slice(start, stop - start)
            for text, label in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                documents[label].update(set(words_of(text or b"")))
        words = list(documents[0].keys() | documents[1].keys())
        if not words:
            continue
        runs, sizes = spelling(words)
        found, place = np.unique(runs, return_inverse=True)
        ordinary, toxic = (np.bincount(place, np.repeat([seen[w] for w in words], sizes)).astype(np.int64) for seen in documents)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic), pa.array(ordinary)],
                                         names=["run", "toxic", "ordinary"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> SpellingModel:
    """Learn from the documents that ``labels`` marks 1 or 0.

    Every such document counts towards the models, but for a fifth that is kept
    back to turn word scores into chances: at most ``sample`` toxic and twice as
    many ordinary ones, those whose keys have the lowest hashes.  The models grow
    with the spellings in the corpus, and must fit into memory.  Rows with a null
    key or another label are ignored, and a document labelled twice is toxic if
    any label says so.  Without documents of both classes every text scores one
    half.
    """
    marked = stored(labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
                    .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("long").alias("_label")), "toxicity-labels")
    fifth = marked.withColumn("_order", F.xxhash64("_key")).filter("pmod(_order, 5) = 0")
    back = stored(fifth.filter("_label = 1").orderBy("_order", "_key").limit(sample)
                  .unionAll(fifth.filter("_label = 0").orderBy("_order", "_key").limit(2 * sample))
                  .select("_key", "_label"), "toxicity-kept-back")
    texts = documents.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    taught = marked.join(F.broadcast(back.select("_key")), "_key", "left_anti")
    # Labels grow with the corpus, so they are never copied to every worker.
    counts = (texts.join(taught.hint("merge"), "_key").select("_text", "_label")
              .mapInArrow(_run_counts, "run long, toxic long, ordinary long")
              .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))).toPandas()
    counts = counts.sort_values("run")
    if not counts.toxic.sum() or not counts.ordinary.sum():
        none = np.zeros(0, dtype=np.int64)
        return SpellingModel(none, none.astype(float), none, none.astype(float), 0.0, 0.0)
    model = fit_spelling(*(counts[c].to_numpy().astype(np.int64) for c in ("run", "toxic", "ordinary")))
    held = documents.sparkSession.sparkContext.broadcast(model)
    tried = with_text_columns(texts.join(F.broadcast(back), "_key"), "_text", "value double",
                              lambda texts: [pa.array(most_telling(texts, held.value))], ["_label"]).toPandas()
    slope, offset = fit_logistic(tried.value.to_numpy(), tried._label.to_numpy() == 1)
    return replace(model, slope=slope, offset=offset, known={})


def score_toxicity(df: DataFrame, model: SpellingModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``score``, the chance (0 to 1) that each whole text is toxic; null and empty texts have the lowest.

    A column of this name is replaced; ``keep`` lists the columns to return, all by default.
    """
    held = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> list[pa.Array]:
        value = most_telling(texts, held.value)
        return [pa.array(1 / (1 + np.exp(-(held.value.slope * value + held.value.offset))))]

    return with_text_columns(df, text, "score double", score, keep)


def without_toxic(df: DataFrame, model: SpellingModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``df``, unchanged, whose texts are toxic with a chance below ``threshold``."""
    rows, text = numbered(df, text)
    return score_toxicity(rows, model, text).filter(F.col("score") < threshold).select(rows.columns).toDF(*df.columns)
