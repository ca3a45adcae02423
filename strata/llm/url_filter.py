"""Wildcard rules over URLs, all matched at once by a bit-parallel automaton.

A URL is judged by its canonical form: a dot, the lower-cased host and the
path (``.www.example.com/en/1``).  In a pattern ``*`` stands for any run of
characters other than ``/``, ``**`` for any run at all and ``?`` for one
character other than ``/``; everything else stands for itself.  So
``*.example.com/en/**`` matches pages below ``/en/`` on that host and on all
its subdomains.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import numbered

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A wildcard pattern and its verdict; ``name`` is set for host rules only."""

    pattern: str
    verdict: str
    name: str | None = None


def host_rule(host: str, path: str, verdict: str) -> UrlRule:
    """The rule for ``host`` and its subdomains where the path starts with ``path``."""
    return UrlRule(f"*.{host}{path}**", verdict, f"{host}{path}")


class GlobAutomaton:
    """Shift-And simulation of many wildcard patterns in words of 64 bits.

    Each pattern of m literals takes m + 1 neighbouring bits; bit j is set when
    the text so far can be matched by the pattern up to its j-th literal.  A
    wildcard lets the bit before it survive a character.
    """

    def __init__(self, patterns: Sequence[str]):
        literals = sorted({c for p in patterns for c in p if c not in "*?"} | {"/"})
        self.alphabet = np.array([ord(c) for c in literals], dtype=np.uint32)
        symbols = len(literals) + 1  # the last one stands for every other character
        slash = literals.index("/")
        steps, stays, starts, self.finals, bit = [], [], [], [], 0
        for pattern in patterns:
            starts.append(bit)
            for token in re.findall(r"\*+|\?|[^*?]", pattern):
                if token[0] == "*":
                    stays += [(bit, s) for s in range(symbols) if len(token) > 1 or s != slash]
                    continue
                bit += 1
                steps += ([(bit, s) for s in range(symbols) if s != slash] if token == "?"
                          else [(bit, literals.index(token))])
            self.finals.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self.step, self.stay = (self._masks(pairs, symbols) for pairs in (steps, stays))
        self.start = self._masks([(b, 0) for b in starts], 1)[0]

    def _masks(self, pairs: list[tuple[int, int]], symbols: int) -> np.ndarray:
        masks = np.zeros((symbols, self.words), dtype=np.uint64)
        for bit, symbol in pairs:
            masks[symbol, bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text the index of the first pattern that matches it whole, else -1."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes
        codes = np.where(known, at, len(self.alphabet))
        begin = (np.cumsum(sizes) - sizes)[order]
        longest_first = sizes[order]
        state = np.tile(self.start, (len(sizes), 1))
        for t in range(int(longest_first[0]) if len(sizes) else 0):
            alive = int(np.searchsorted(-longest_first, -t, side="left"))  # texts longer than t
            symbol, now = codes[begin[:alive] + t], state[:alive]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:alive] = (moved & self.step[symbol]) | (now & self.stay[symbol])
        found = np.full(len(sizes), -1, dtype=np.int32)
        for i in reversed(range(len(self.finals))):
            word, bit = divmod(self.finals[i], 64)
            found[order[(state[:, word] >> np.uint64(bit)) & np.uint64(1) == 1]] = i
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` of each URL.

    Among host rules that match, the longest name wins, and any host rule goes
    before the wildcard rules, which count in the order given.  ``rule`` is the
    host rule's name, ``pattern`` the pattern that decided; both are null when
    they do not apply.  A URL that no rule matches gets ``default``.  A null
    URL, or one without ``://``, has an empty host and path.  Columns of these
    five names in ``pages`` are replaced; rows are neither lost nor merged.
    """
    ranked = sorted(rules, key=lambda r: (r.name is None, -len(r.name or "")))
    automaton = GlobAutomaton([r.pattern for r in ranked])

    @F.pandas_udf("int")
    def decide(canonical: pd.Series) -> pd.Series:
        return pd.Series(automaton.first_match(canonical.tolist()))

    def pick(values: list[str | None]) -> Column:
        return F.get(F.array(*[F.lit(v).cast("string") for v in values]), F.col("found"))

    rows, place = numbered(pages, url)
    host, path = url_host(F.col(place)), url_path(F.col(place))
    judged = rows.withColumns({"found": decide(F.concat(F.lit("."), host, path)), "host": host, "path": path})
    kept = [F.col(new).alias(old) for new, old in zip(rows.columns, pages.columns)
            if old not in {"host", "path", "rule", "pattern", "verdict"}]
    return judged.select(
        *kept, "host", "path",
        pick([r.name for r in ranked]).alias("rule"), pick([r.pattern for r in ranked]).alias("pattern"),
        F.coalesce(pick([r.verdict for r in ranked]), F.lit(default)).alias("verdict"))
