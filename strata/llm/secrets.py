"""Secrets in documents: known forms, private keys, and strings that compress badly where a secret is expected.

The last kind needs no pattern for the secret itself.  A candidate that
follows a word such as "key" or "auth" is compressed after its surroundings,
with a dictionary of common code and identifiers at hand; what it adds to the
compressed size is its novelty.  Names, paths and words add little, random
strings add nearly all their information.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import numbered, with_text_columns

# Known forms by kind, and the least length of the part that counts (the last group, else the whole match).
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16),
}
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# A string that may be a secret, within ``REACH`` characters of a word that announces one.
SENSITIVE = re.compile(
    r"secret|token|passwd|password|passphrase|credential|bearer|private[ _-]?key|access[ _-]?key|api[ _-]?key|auth", re.I | re.A)
REACH = 24
CANDIDATE = re.compile(r"[^\n]{0,%d}?(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})={0,2}" % REACH)
SENSITIVE_WORDS = ("secret", "token", "passw", "passphrase", "credential", "bearer", "key", "auth")
SURROUNDINGS = 64
# Compressed bytes that each character must add to count as novel; random letters and digits add 0.75 or more.
NOVELTY = 0.7

# A private key after its header line, up to the footer (last group), the next header or the end of the text.
KEY_BLOCK = re.compile(r"-{4,5}\x20?BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?\x20?-{4,5}(.*?)(?=(-{4,5}\x20?END )|-{4}|\Z)", re.S)
KEY_LINE = re.compile(r"[A-Za-z0-9+/]{16,}")
# Without a footer, the lines of the key directly after the header and its fields.
OPEN_KEY = re.compile(r"(?:\s*[A-Za-z-]+:[^\n]*\n)*[^A-Za-z0-9]{0,12}((?:[^A-Za-z0-9]{0,12}[A-Za-z0-9+/]{16,}={0,2})+"
                      r"(?:[^A-Za-z0-9]{1,12}[A-Za-z0-9+/]+(?:=+|\Z))?)")

# Code and identifiers that often stand near secrets without being any.
COMMON_TEXT = b"""
import os, sys, json, base64, hashlib, logging, requests, subprocess, configparser
from typing import Optional, Dict, List; from pathlib import Path; from datetime import datetime, timedelta
def get_secret(name): return os.environ.get(name) ; def load_config(path): with open(path) as file: return json.load(file)
public static final String PRIVATE_KEY = System.getenv("PRIVATE_KEY"); private static String accessToken = null;
const client = new Client({ authorization: process.env.AUTHORIZATION, credentials: process.env.CREDENTIALS });
username password passphrase credential authorization authentication authenticated certificate configuration
access_token refresh_token client_id client_secret api_key secret_key private_key public_key session_token
application development production environment repository description international implementation documentation
http://localhost:8080/api/v1/ https://www.example.com/index.html /usr/local/bin /etc/ssl/certs /home/user/.ssh/id_rsa
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx 0000000000000000 ----------------
your_api_key_here changeme placeholder example_password insert-your-token-here undefined null true false
"""
SPANS = "secrets array<struct<kind:string,start:int,end:int>>"


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """Matches of ``FORMS`` as (start, end, kind), by start and then in the order of the kinds."""
    found, lowered = [], text.lower()
    for kind, (form, least) in FORMS.items():
        if kind == "assign" and not any(w in lowered for w in ASSIGN_WORDS):
            continue
        found += [(m.start(), m.end(), kind) for m in form.finditer(text) if len(m[m.lastindex or 0]) >= least]
    return sorted(found, key=lambda s: s[0])


class Novelty:
    """Compressed size that a string adds to what stands around it."""

    def __init__(self):
        words = zstandard.ZstdCompressionDict(COMMON_TEXT, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = lambda data, z=zstandard.ZstdCompressor(level=3, dict_data=words): len(z.compress(data))

    def per_character(self, before: str, candidate: str, after: str) -> float:
        around = (before + after).encode("utf-8", "replace")
        return (self.size(around + candidate.encode()) - self.size(around)) / len(candidate)


def private_keys(text: str) -> list[tuple[int, int, str]]:
    """The encoded part of each private key that stands under its header, all lines as one."""
    found = []
    for block in KEY_BLOCK.finditer(text) if "PRIVATE KEY" in text else ():
        start, end = block.span(1)
        if block[2]:
            line = KEY_LINE.search(text, start, end)
            span = line and (line.start(), start + len(block[1].rstrip()))
        else:
            lines = OPEN_KEY.match(text, start, end)
            span = lines and lines.span(1)
        if span:
            found.append((*span, "pem"))
    return found


def novel_strings(text: str, taken: list[tuple[int, int, str]], novelty: Novelty) -> list[tuple[int, int, str]]:
    """Strings outside ``taken`` that stand where a secret is expected and do not compress."""
    lowered = text.lower()
    if not any(w in lowered for w in SENSITIVE_WORDS):
        return []
    # Known spans as stretches that do not touch, so that a look at one of them tells.
    starts, ends = [], []
    for start, end, _ in sorted(taken):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    found, judged = [], set()
    for word in SENSITIVE.finditer(text):
        at, left = word.end(), REACH
        # Names and paths on the way to a secret do not count towards the distance.
        while (match := CANDIDATE.match(text, at)) and (left := left - (match.start(1) - at)) >= 0:
            (start, stop), at = match.span(1), match.end()
            known = bisect_right(ends, start)
            if start in judged or known < len(starts) and starts[known] < at:
                continue
            judged.add(start)
            before, after = text[max(0, start - SURROUNDINGS) : start], text[at : at + SURROUNDINGS]
            if novelty.per_character(before, text[start:stop], after) >= NOVELTY:
                found.append((start, at, "novel"))
    return found


def find_secrets(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``secrets``: kind, start and end (code points, end exclusive) of each, by start.

    Spans of the known forms and of private keys (``pem``) may overlap those of
    another kind; ``novel`` spans overlap no other.  Null and empty texts have
    none.  A column of this name is replaced; ``keep`` lists the columns to
    return, all by default.
    """
    def scan(texts: list[bytes]) -> list[pa.Array]:
        novelty, rows = Novelty(), []
        for raw in texts:
            value = raw.decode("utf-8", "replace")
            spans = [*known_forms(value), *private_keys(value)]
            spans = sorted([*spans, *novel_strings(value, spans, novelty)], key=lambda s: s[0])
            rows.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(rows, pa.list_(span))]

    return with_text_columns(df, text, SPANS, scan, keep)


def masked(df: DataFrame, text: str = "text", length: str | None = "n_chars", mask: str = "[SECRET]") -> DataFrame:
    """``df`` with every secret in ``text`` replaced by ``mask``, overlapping ones as one.

    No row is dropped, and texts without secrets stay as they are, null ones
    too.  ``length``, if ``df`` has such a column, is set to the new number of
    code points where the text changed.
    """
    rows, place = numbered(df, text)
    found, old, spans = find_secrets(rows, place), F.col(place), F.col("secrets")

    def step(done: Column, secret: Column) -> Column:
        """Take over what lies between the last secret and this one, and put the mask."""
        between = F.substring(old, done["at"] + 1, secret["start"] - done["at"])
        apart = F.when(secret["start"] >= done["at"], F.concat(done["text"], between, F.lit(mask)))
        return F.struct(apart.otherwise(done["text"]).alias("text"), F.greatest(done["at"], secret["end"]).alias("at"))

    clean = F.aggregate(spans, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                        lambda done: F.concat(done["text"], F.substring(old, done["at"] + 1, F.length(old))))
    found = found.withColumn("_clean", F.when(F.size(spans) > 0, clean).otherwise(old))
    columns = {place: F.col("_clean")}
    if length in df.columns:
        name = f"_{df.columns.index(length)}"
        new = F.length("_clean").cast(df.schema[length].dataType)
        columns[name] = F.when(F.size(spans) > 0, new).otherwise(F.col(name))
    return found.withColumns(columns).select(rows.columns).toDF(*df.columns)
