"""Licence notices, recognised by their sentences.

A text is cut into sentences.  Each is normalised and looked up among known
licence sentences, which are cut the same way; the sequence of those found is
matched against rules, which list the sentences of each licence notice in order.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.texts import with_text_columns

# Sentences of licence notices, by identifier.  Anything may stand in the place of "..." at the start, such as a name.
SENTENCES = {
    "apache-under": "... licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License").',
    "apache-comply": "You may not use this file except in compliance with the License.",
    "apache-obtain": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
    "apache-as-is": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                    "applicable law or agreed to in writing, software distributed under the License is distributed on an "
                    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "... licensed under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                      "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                      "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                      "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                      "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-permission-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                          "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                          "copies.",
    "free": "... is free software:",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-obtain": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "mpl-under": "... licensed under the Mozilla Public License, version 2.0.",
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                          "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement:",
    "bsd-endorse": "... be used to endorse or promote products derived from this software without specific prior written "
                   "permission.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc0": "This work is dedicated to the public domain under CC0 1.0.",
}
# Licences and the sentences, in order, that state them.  Longer rules go first.
RULES = [
    ("BSD-4-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-header", "apache-comply", "apache-as-is"]),
    ("Apache-2.0", ["apache-header", "apache-comply", "apache-obtain"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["apache-under"]),
    ("MIT", ["mit-permission", "mit-notice"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-permission"]),
    ("ISC", ["isc-permission-old"]),
    ("MPL-2.0", ["mpl-subject", "mpl-obtain"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("MPL-2.0", ["mpl-under"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC0-1.0", ["cc0"]),
]
# The GNU licences share their wording; a comma or a semicolon may stand before the version.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
for _license, _name, _version in GNU:
    _terms = "... you can redistribute it and/or modify it under the terms of the " + _name
    _published = "as published by the Free Software Foundation"
    _later = f"either version {_version} of the License, or (at your option) any later version."
    for _kind, _wordings in {
        "or-later": [f"{_terms} {_published}, {_later}", f"{_terms} {_published}; {_later}"],
        "only": [f"{_terms} {_published}, version {_version} of the License.", f"{_terms} {_published}, version {_version}.",
                 f"{_terms} {_published}; version {_version} of the License.", f"{_terms} {_published}; version {_version}.",
                 f"{_terms} version {_version} {_published}.", f"... licensed under the {_name}, version {_version}."],
    }.items():
        for _i, _wording in enumerate(_wordings):
            SENTENCES[f"{_license}-{_kind}-{_i}"] = _wording
            RULES += [(f"{_license}-{_kind}", [*_before, f"{_license}-{_kind}-{_i}"]) for _before in (["free"], [])]
# Project descriptions that point to a file with the whole licence, named as it is or by a link.
for _license, _name in {"MIT": "MIT License", "Apache-2.0": "Apache License 2.0", "ISC": "ISC License",
                        "BSD-3-Clause": "BSD 3-Clause License", "BSD-2-Clause": "BSD 2-Clause License"}.items():
    for _i, _file in enumerate(["LICENSE", "LICENSE.md", "LICENSE.txt"]):
        for _kind, _link in {"file": _file, "link": f"[{_file}]({_file})"}.items():
            SENTENCES[f"{_license}-{_kind}-{_i}"] = f"... licensed under the {_name} - see the {_link} file for details."
            RULES.append((_license, [f"{_license}-{_kind}-{_i}"]))
# Identifiers of all these licences, as they stand at the top of source files.
for _license in sorted({name for name, _ in RULES}):
    SENTENCES[f"id-{_license}"] = f"... SPDX-License-Identifier: {_license}"
    RULES.append((_license, [f"id-{_license}"]))
# Bytes that may lie between one sentence of a notice and the next.
NEAR = 1000
NOTICES = "notices array<struct<license:string,start:int,end:int>>"
# Letters in lower case, digits, line breaks and signs that may end a sentence stay; other ASCII signs part words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if chr(b) in "0123456789.;:!?\n" or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))
# No plain text has a zero byte; it stands for a line break that ends a sentence.
SENTENCE_END = re.compile(rb"[.;:!?]+(?:\s|$)|\0")
IDENTIFIER = re.compile(rb"(spdx license identifier):([^\n]*)(\n?)")


def plain_text(text: bytes) -> bytes:
    """``text`` of the same length with ``PLAIN`` signs only.

    The colon of a web address or before a licence's identifier ends no sentence, but the identifier's line does.
    """
    plain = text.translate(PLAIN).replace(b"https:  ", b"http    ").replace(b"http:  ", b"http   ")
    return IDENTIFIER.sub(lambda m: m[1] + b" " + m[2] + b"\0" * len(m[3]), plain)


class SentenceBook:
    """Known sentences, cut like the texts that they are looked up in."""

    def __init__(self, sentences: dict[str, str]):
        self.parts, self.whole, self.tails = {}, set(), set()
        for name, text in sentences.items():
            cut = [b" ".join(part.split()) for part in SENTENCE_END.split(plain_text(text.removeprefix("...").encode()))]
            self.parts[name] = parts = [part for part in cut if part]
            self.tails.update(parts[:1] if text.startswith("...") else [])
            self.whole.update(parts)
        self.longest = max((len(part.split()) for part in self.whole), default=0)
        self.endings = tuple(b" " + tail for tail in self.tails)

    def rules(self, rules: list[tuple[str, list[str]]]) -> list[tuple[str, list[bytes]]]:
        """``rules`` over the parts that sentences are cut into."""
        return [(name, [part for sentence in listed for part in self.parts[sentence]]) for name, listed in rules]

    def known(self, words: bytes) -> bytes:
        """The known part that ``words`` are or, if its start is open, end in; else nothing."""
        if words in self.whole:
            return words
        if (b" " + words).endswith(self.endings):
            return max((tail for tail in self.tails if words.endswith(b" " + tail)), key=len)
        return b""

    def find(self, text: bytes) -> list[tuple[bytes, int, int]]:
        """Known parts of sentences in a text with their byte offsets, in order.

        A sentence ends with a stop; it may run over several lines, and it may
        begin on a new line after one that has no stop.  The longest known part
        that ends at a stop counts.
        """
        plain, found, start = plain_text(text), [], 0
        ends = [m.end() for m in SENTENCE_END.finditer(plain)]
        for end in ends if ends and ends[-1] == len(plain) else [*ends, len(plain)]:
            body = plain[start:end].rstrip(b".;:!?\n \0")
            line, words, best, first = len(body), [], b"", 0
            while line >= 0 and len(words) <= self.longest:
                begin = body.rfind(b"\n", 0, line) + 1
                words = body[begin:line].split() + words
                part = self.known(b" ".join(words))
                if len(part) > len(best):
                    best, first = part, begin
                line = begin - 1
            if best:
                found.append((best, start + first, start + len(body)))
            start = end
        return found


def match_rules(found: list[tuple[bytes, int, int]], rules: list[tuple[str, list[bytes]]]) -> list[tuple[str, int, int]]:
    """Licences stated by a sequence of sentences; each sentence serves the first longest rule that fits at it.

    Sentences further apart than ``NEAR`` belong to different notices.
    """
    notices, at, names = [], 0, [name for name, _, _ in found]
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    far = [b - a > NEAR for (_, _, a), (_, b, _) in zip(found, found[1:])]
    while at < len(found):
        fits = next((r for r in ordered if names[at : at + len(r[1])] == r[1] and not any(far[at : at + len(r[1]) - 1])), None)
        if fits:
            notices.append((fits[0], found[at][1], found[at + len(fits[1]) - 1][2]))
        at += len(fits[1]) if fits else 1
    return notices


def find_licenses(df: DataFrame, text: str = "text", keep: list[str] | None = None, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``df`` with ``notices``: licence, start and end (code points, end exclusive) of each notice, in order.

    Case, punctuation and line breaks inside a sentence do not matter.  Other
    sentences between those of a rule are passed over, up to ``NEAR`` bytes.  Null and empty texts
    have no notices.  A column of this name is replaced; ``keep`` lists the
    columns to return, all by default.
    """
    def scan(texts: list[bytes]) -> list[pa.Array]:
        book, rows = SentenceBook(sentences), []
        cut_rules = book.rules(rules)
        for text in texts:
            place = lambda byte, text=text: len(text[:byte].decode("utf-8", "replace"))
            rows.append([{"license": name, "start": place(a), "end": place(b)}
                         for name, a, b in match_rules(book.find(text), cut_rules)])
        notice = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(rows, pa.list_(notice))]

    return with_text_columns(df, text, NOTICES, scan, keep)
