"""License texts in documents, found by patience alignment with templates.

Words that occur once in both the template and a stretch of text anchor the alignment; the
longest increasing run of anchors is kept, and the gaps between them are aligned the same
way, where more words are unique.  The share of template words aligned is the coverage.

Licenses share most of their wording, so coverage alone cannot tell them apart.  The words that
name a license, its version and its conditions must stand in the text without a gap or a change.

Known in full are Apache-2.0, MIT, ISC, BSD with 2, 3 and 4 clauses, GPL-2.0 and -3.0, LGPL-2.1 and
-3.0, AGPL-3.0, MPL-2.0, CC0-1.0, the Unlicense and the six CC BY licenses 4.0; for most of them,
usual notices that only name the license are known too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

from creditreg.llm.words import row_blocks, words

# Public licence notices as projects usually state them.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MIT notice": "Released under the MIT License.",
    "MIT opening": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.""",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "BSD opening": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    "Reserved": "All rights reserved.",
}
# The phrases of each template, in order, that tell its license from others.
IDENTITY = {
    "Apache-2.0 notice": ("Apache License, Version 2.0",),
    "Apache-2.0 header": ("Apache License, Version 2.0",),
    "MIT notice": ("MIT License",),
    "MIT opening": ("Permission is hereby granted, free of charge", "this permission notice shall be included"),
    "GPL-3.0 notice": ("GNU General Public License, version 3",),
    "GPL-3.0 header": ("GNU General Public License", "version 3 of the License"),
    "CC-BY-NC-4.0 notice": ("CC BY-NC 4.0",),
    "CC-BY-4.0 notice": ("CC BY 4.0",),
    "BSD opening": ("Redistribution and use in source and binary forms",),
    "Reserved": ("All rights reserved",),
}


def _add(name: str, text: str, *phrases: str) -> None:
    TEMPLATES[name] = text
    IDENTITY[name] = phrases


def _add_notices() -> None:
    for name, title in {"ISC": "ISC", "BSD": "BSD", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause"}.items():
        _add(f"{name} notice", f"Released under the {title} License.", f"{title} License")
    for terms in ("BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        _add(f"CC-{terms}-4.0 notice", f"Licensed under CC {terms} 4.0.", f"CC {terms} 4.0")
    _add("CC0-1.0 notice", "Licensed under CC0 1.0.", "CC0 1.0")
    _add("MPL-2.0 notice", "Licensed under the Mozilla Public License, Version 2.0.", "Mozilla Public License, Version 2.0")
    _add("MPL-2.0 header", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
         "Mozilla Public License, v. 2.0")
    header = TEMPLATES["GPL-3.0 header"]
    for name, kind, version in (("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
                                ("AGPL-3.0", "Affero ", "3")):
        title = f"GNU {kind}General Public License"
        _add(f"{name} notice", f"This work is licensed under the {title}, version {version}.", f"{title}, version {version}")
        _add(f"{name} header", re.sub(r"GNU\s+General Public License", title, header).replace("version 3", f"version {version}"),
             title, f"version {version} of the License")


def _add_full_texts() -> None:
    def text(name: str) -> str:
        return files("creditreg.llm").joinpath("license_texts", f"{name}.txt").read_text("utf-8")

    for name, *phrases in (
            ("Apache-2.0", "Apache License Version 2.0, January 2004"),
            ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
            ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
            ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
            ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
            ("MPL-2.0", "Mozilla Public License Version 2.0"),
            ("CC0-1.0", "CC0 1.0 Universal"),
            ("Unlicense", "This is free and unencumbered software released into the public domain")):
        _add(name, text(name), *phrases)

    # Texts that start with an owner's name or a title of their own are known from their first sentence on.
    grant = "Permission is hereby granted, free of charge"
    _add("MIT", grant + text("MIT").split(grant)[1], grant, "this permission notice shall be included")
    grant = "Permission to use, copy, modify"
    _add("ISC", grant + text("ISC").split(grant)[1], "for any purpose with or without fee is hereby granted",
         "this permission notice appear in all copies")
    grant, endorse = "Redistribution and use in source and binary forms", "endorse or promote products derived from this software"
    two, three = (grant + text(f"BSD-{n}-Clause").split(grant)[1] for n in (2, 3))
    advertise = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    _add("BSD-2-Clause", two, grant, "Redistributions in binary form must reproduce")
    _add("BSD-3-Clause", three, grant, endorse)
    _add("BSD-4-Clause", three.replace("3. Neither", f"3. {advertise}: This product includes software developed by the "
                                       "University. 4. Neither"), grant, advertise, endorse)

    # The terms of the AGPL are those of the GPL but for section 13.
    title = "GNU Affero General Public License Version 3, 19 November 2007"
    terms = text("GPL-3.0").split("TERMS AND CONDITIONS\n")[1]
    _add("AGPL-3.0", f"{title} TERMS AND CONDITIONS {re.sub(r'(?s)  13[.] Use with.*?(?=  14[.] )', '', terms)}", title)

    # The CC BY licenses share all but the paragraphs on their conditions.
    whole = "Creative Commons Attribution-ShareAlike 4.0" + re.split(
        r"={60,}|Creative Commons Attribution-ShareAlike 4[.]0", text("CC-BY-SA-4.0"), maxsplit=3)[3].split("=" * 60)[0]
    _add("CC-BY-SA-4.0", whole, "Creative Commons Attribution-ShareAlike 4.0 International Public License")
    shared = re.sub(r"(?s)  c[.] BY-SA Compatible.*?(?=  d[.] )|  g[.] License Elements.*?(?=  h[.] )"
                    r"|  b[.] Additional offer.*?(?=  c[.] No)|  b[.] ShareAlike[.].*?(?=Section 4 )", "", whole)
    for name, title in {"BY": "", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike",
                        "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
        _add(f"CC-{name}-4.0", shared.replace("Attribution-ShareAlike", f"Attribution{title}"),
             f"Creative Commons Attribution{title} 4.0 International Public License")


_add_notices()
_add_full_texts()


def increasing_run(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    below: list[int] = []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        at[pile:pile + 1] = [k]
    run, k = [], at[-1] if at else -1
    while k >= 0:
        run.append(k)
        k = below[k]
    return run[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Aligned (template word, text word) positions, in order."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Equal words at both ends of a gap need no anchor.
        while a < b and c < d and template[a] == text[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a >= b or c >= d:
            continue
        once = [{w for w, n in Counter(part).items() if n == 1} for part in (template[a:b], text[c:d])]
        shared = once[0] & once[1]
        place = {w: k for k, w in enumerate(text[c:d], c) if w in shared}
        anchors = [(k, place[w]) for k, w in enumerate(template[a:b], a) if w in shared]
        kept = [anchors[k] for k in increasing_run([p for _, p in anchors])]
        matched += kept
        edges = [(a - 1, c - 1), *kept, (b, d)]
        if kept:
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r - p > 1 and s - q > 1]
    return sorted(matched)


def _stretches(text: list[bytes], vocabulary: frozenset[bytes], size: int) -> Iterator[tuple[int, int]]:
    """Stretches that can hold a copy of a template of ``size`` words: runs of its words with short gaps."""
    reach = size // 4 + 2
    start = last = None
    for k, word in enumerate(text):
        if word in vocabulary:
            if start is not None and k - last > reach:
                yield start, last + 1
                start = None
            start, last = (k if start is None else start), k
    if start is not None:
        yield start, last + 1


def _places(phrase: list[bytes], joined: bytes) -> Iterator[int]:
    """Word positions of ``phrase`` in a text whose words are joined, and enclosed, by single spaces."""
    sought = b" " + b" ".join(phrase) + b" "
    at = word = 0
    while (found := joined.find(sought, at)) >= 0:
        word += joined.count(b" ", at, found)
        yield word
        at, word = found + 1, word + 1


def _identified(template: list[bytes], phrases: list[list[bytes]], document: list[bytes], joined: bytes,
                coverage: float) -> Iterator[tuple[float, int, int]]:
    """Coverage, first word and end word of the copies of ``template`` that hold all its ``phrases`` unchanged.

    The first phrase fixes where a copy is; the words before and after it are aligned from there outwards.
    """
    marks, at = [], 0
    for phrase in phrases:
        at = next(k for k in range(at, len(template)) if template[k:k + len(phrase)] == phrase)
        marks.append(range(at, at + len(phrase)))
        at += len(phrase)
    head, tail = marks[0].start, marks[0].stop
    done = 0
    for place in _places(phrases[0], joined):
        if place < done:
            continue
        after = place + len(phrases[0])
        before = align(template[:head][::-1], document[max(done, place - 2 * head):place][::-1])
        behind = align(template[tail:], document[after:after + 2 * (len(template) - tail)])
        aligned = len(before) + len(phrases[0]) + len(behind)
        where = {tail + p: after + q for p, q in behind}
        if aligned >= coverage * len(template) and all(
                where.get(k) == where.get(mark.start, -len(template)) + k - mark.start for mark in marks[1:] for k in mark):
            done = after + (behind[-1][1] + 1 if behind else 0)
            yield aligned / len(template), place - (before[-1][1] + 1 if before else 0), done


def find_licenses(text: str | None, templates: dict[str, list[bytes]], coverage: float,
                  identity: dict[str, list[list[bytes]]] | None = None) -> list[tuple[str, float, int, int]]:
    """Name, coverage, first word and end word of every copy of a template in ``text``.

    Templates named in ``identity`` are only found where those phrases stand unchanged.
    """
    found = []
    document = words(text)
    present = set(document)
    joined = b" " + b" ".join(document) + b" "
    for name, template in templates.items():
        phrases = (identity or {}).get(name)
        if phrases and not all(w in present for phrase in phrases for w in phrase):
            continue
        # Coverage cannot reach the threshold when too many of the template's words are absent.
        if sum(w in present for w in template) < coverage * len(template):
            continue
        if phrases:
            found += [(name, *match) for match in _identified(template, phrases, document, joined, coverage)]
            continue
        vocabulary = frozenset(template)
        for start, end in _stretches(document, vocabulary, len(template)):
            # Copies may follow one another: after each found copy, the rest of the stretch is aligned.
            while end - start >= coverage * len(template):
                stop = min(end, start + 2 * len(template))
                pairs = align(template, document[start:stop])
                first, last = (start + pairs[0][1], start + pairs[-1][1] + 1) if pairs else (start, start)
                if len(pairs) >= coverage * len(template) and last - first <= 2 * len(template):
                    found.append((name, len(pairs) / len(template), first, last))
                    start = last
                elif stop < end:
                    start += max(1, len(template) // 2)
                else:
                    break
    # Where templates overlap, the one that explains more words stands.
    best: list[tuple[str, float, int, int]] = []
    for match in sorted(found, key=lambda m: (-m[1] * len(templates[m[0]]), m[2], m[0])):
        if all(match[3] <= b[2] or match[2] >= b[3] for b in best):
            best.append(match)
    return sorted(best, key=lambda m: m[2])


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, coverage: float = 0.8,
                  identity: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Add ``licenses`` to ``docs``: the templates of which at least ``coverage`` is found, in text order.

    Each entry has ``name``, ``coverage`` (share of the template's words aligned), ``first_word`` and
    ``end_word`` (exclusive).  Words are compared with A-Z lower-cased and punctuation ignored.  Null and
    empty texts have none.  An input column named ``licenses`` is replaced.

    ``identity`` has, by template name, the phrases of the template that must be in the text unchanged.
    It defaults to ``IDENTITY`` for the built-in templates and to nothing for others.
    """
    if identity is None:
        identity = IDENTITY if templates is None else {}
    phrases = {name: [words(phrase) for phrase in each] for name, each in identity.items()}
    split = {name: words(text) for name, text in (TEMPLATES if templates is None else templates).items()}
    split = {name: template for name, template in split.items() if template}
    docs = docs.drop("licenses")
    entry = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            found = [[dict(zip(entry.names, m)) for m in find_licenses(t, split, coverage, phrases)]
                     for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(found, pa.list_(entry))],
                                             [*block.schema.names, "licenses"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(
        run, f"{columns}licenses array<struct<name:string,coverage:double,first_word:int,end_word:int>>")
