"""Phrase mining, repeated word runs and sequence packing against brute force over small rows, odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import phrases as P
from strata.llm.packing import dominant_sets, packed, plan_sequences, token_pieces
from strata.llm.word_runs import SquareCatcher, find_runs, runs_of

CLASHING = "doc_id long, text string, lang string, n long, ids string, runs string, _text string"


def all_runs(words):
    """Maximal repetitions by trying every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating_words(rng, n):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        start, end = sorted(rng.randrange(n + 1) for _ in range(2))
        period = rng.randrange(1, 12)
        for i in range(start + period, end):
            words[i] = words[i - period]
    return words


def test_runs_are_those_of_every_period():
    rng = random.Random(1)
    for _ in range(600):
        words = repeating_words(rng, rng.randrange(200))
        assert runs_of([str(w).encode() for w in words]) == all_runs(words)
        catcher, at = SquareCatcher(), 0
        while at < len(words):
            step = rng.choice([1, 3, 17, 64])
            catcher.append(np.array(words[at : at + step]))
            at += step
        assert catcher.runs() == all_runs(words)


def test_repeated_words_are_collapsed(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, repeating_words(rng, 150))) for _ in range(40)]
    texts += [None, "", " \n\t", "one", "a " * 60_000, "a\tb\nc  " * 9, "ä b " * 24, texts[0]]
    rows = [(i, t, "en", None, "x", "y", "z") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, CLASHING)
    found = find_runs(df)
    assert set(found.columns) == {*df.columns, "n_words", "collapsed"}
    for row in found.collect():
        words = re.findall("[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert (row.text, row._text, row.ids) == (texts[row.doc_id], "z", "x")
    assert find_runs(df.limit(0)).collect() == []


def fewest_sequences(counts, capacity):
    """The best packing, by trying every set of pieces beside the longest one."""
    @lru_cache(None)
    def fewest(pieces):
        if not pieces:
            return 0
        rest, sets = pieces[1:], set()

        def grow(at, room, chosen):
            sets.add(chosen)
            for i in range(at, len(rest)):
                if rest[i] <= room:
                    grow(i + 1, room - rest[i], (*chosen, i))

        grow(0, capacity - pieces[0], ())
        return 1 + min(fewest(tuple(p for i, p in enumerate(rest) if i not in chosen)) for chosen in sets)

    return fewest(tuple(n for n in range(capacity, 0, -1) for _ in range(counts[n])))


def test_fixed_sets_leave_a_best_packing_possible():
    rng = random.Random(3)
    fixed = 0
    for _ in range(300):
        capacity = rng.choice([7, 10, 13, 20])
        counts = np.bincount([rng.randint(1, capacity) for _ in range(rng.randrange(1, 9))], minlength=capacity + 1)
        left = counts.copy()
        sets = sum(times for _, times in dominant_sets(left, capacity))
        fixed += sets
        assert sets + fewest_sequences(left, capacity) == fewest_sequences(counts, capacity)
        used = np.zeros_like(counts)
        for members, times in plan_sequences(counts, capacity):
            assert sum(length * amount for length, amount in members) <= capacity
            for length, amount in members:
                used[length] += times * amount
        assert (used == counts).all()
    assert fixed


def test_packed_pieces_hold_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "Beta's", "γάμμα", "42", "\n", "中文"]) for _ in range(rng.randrange(120))) for _ in range(80)]
    texts += [None, "", "x" * 5000, " " * 300, texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, "en", None, "x", "y", "z") for i, t in enumerate(texts)], CLASHING).repartition(3)
    pieces = token_pieces(df, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64, end=2, keep=["doc_id", "_text"])
    rows = packed(pieces, 64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64 and r.start == len(documents[r.doc_id]) and r._text == "z"
        assert r.piece == 0 or r.length == 64
        documents[r.doc_id] += ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert documents == {i: [*reference.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for places in sequences.values():
        assert all(offset == sum(n for at, n in places if at < offset) for offset, _ in places) and sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(map(len, documents.values())) / 64 + 1
    assert packed(pieces.limit(0), 64).collect() == []
    with pytest.raises(ValueError):
        packed(spark.createDataFrame([(65,)], "length long"), 64)


def all_phrases(rows, longest, least, share, top):
    counts = defaultdict(Counter)
    for language, text in rows:
        for part in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", part)
            counts[language or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for language, seen in counts.items():
        n = sum(k for phrase, k in seen.items() if len(phrase) == 1)
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= share * seen[p[i:j]]}
        best = []
        for p in found.keys() - inside:
            score, cut = min((1_000_000 * seen[p] ** 2 // (seen[p[:i]] * seen[p[i:]]), i) for i in range(1, len(p)))
            best.append((-score, -seen[p], " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out |= {(language, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)}
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_are_those_of_all_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(P, "CHUNK_BYTES", 500)
    rng = random.Random(longest)
    usual = ["New York City", "in spite of", "État d'art", "a b c d", "x"]
    rows = []
    for i in range(150):
        words = [rng.choice(usual) if rng.random() < 0.3 else rng.choice("abcdefgh") for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", "\t", ". ", "\n"]) for w in words)))
    rows += [("en", None), ("en", ""), ("fr", "only once"), rows[0], rows[0], ("de", "z " * 3000)]
    df = spark.createDataFrame([(i, t, lang, None, "x", "y", "z") for i, (lang, t) in enumerate(rows)], CLASHING).repartition(3)
    got = {tuple(r) for r in P.find_phrases(df, longest=longest, least=5, share=60, top=25).collect()}
    assert got == all_phrases(rows, longest, 5, 60, 25) and len(got) > 40


def test_no_documents_have_no_phrases(spark):
    assert P.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
