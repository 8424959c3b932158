"""Licences of files: recognised notices, and inheritance along directories.

The notice in a file's header, or the text of a licence file, is compared with
notice templates by the cosine of TF-IDF vectors. The windows compared run over
line ends, so it doesn't matter how a notice is wrapped. A file without a notice
of its own has the licence of the nearest directory above it that holds a
licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored
from tidings.llm.texts import text_function

#: Every notice has one of these terms.
ANCHORS = {"agpl", "apache", "cc", "cc0", "commons", "distributed", "epl", "gfdl", "governed", "gpl", "lgpl", "license",
           "licensed", "licenses", "mozilla", "mpl", "permission", "redistribute", "redistribution", "released", "unlicense"}
_ANCHOR = re.compile(r"\b(?:licenc|" + "|".join(sorted(ANCHORS)) + ")")

_TERM = re.compile(r"(?:version|\bv\.?|(?<=gpl)v?)[\s*#/-]*(\d+(?:\.\d+)*)|\b(\d+\.\d+)\b"
                   r"|(cc0|0bsd|[234]-clause|gpl-compatible|[al]?gpl|[a-z]+)")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "licences": "licenses", "noderivs": "noderivatives"}
_JOINED = re.compile(r"\b(non|share|no)[ -](commercial|alike|deriv)")


def terms(text: str) -> list[str]:
    """Words and version numbers in order; ``version 2.0``, ``v2`` and ``2.0`` are the same."""
    return [_SPELLINGS.get(word, word) if word else "v" + (version or number).removesuffix(".0")
            for version, number, word in _TERM.findall(_JOINED.sub(r"\1\2", text.lower()))]


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTISING = """ All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
_BSD_NAMES = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: SPDX identifiers, customary notices or passages of the licence's own text, and the terms that tell
#: the licence from its relatives, all of which a notice must have.
_PLAIN = [
    ("0BSD", _ISC, "permission fee"),
    ("0BSD", "0BSD License", "0bsd license"),
    ("BSD-2-Clause", _BSD, "redistributions binary"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-3-Clause", _BSD + _BSD_NAMES, "redistributions binary endorse"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License", "bsd 3-clause"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2-clause"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3-clause"),
    ("BSD-3-Clause", "Licensed under the BSD License", "bsd license"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license", "bsd"),
    ("BSD-4-Clause", _BSD + _BSD_ADVERTISING + _BSD_NAMES, "redistributions binary endorse advertising"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0", "boost license"),
    ("BSL-1.0", "Boost Software License", "boost license"),
    ("BSL-1.0", "BSL License 1.0", "bsl license"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal", "cc0 v1"),
    ("CC0-1.0", "Licensed under CC0 1.0", "cc0 v1"),
    ("CC0-1.0", "Licensed under CC0", "cc0"),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies",
     "permission fee appear"),
    ("ISC", "Licensed under the ISC License", "isc"),
    ("ISC", "ISC License", "isc license"),
    ("MIT", "Released under the MIT License", "released mit"),
    ("MIT", "Licensed under the MIT License", "licensed mit"),
    ("MIT", "MIT License", "mit license"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software""", "permission charge sublicense"),
    ("Python-2.0", "Python Software Foundation License Version 2", "python foundation license v2"),
    ("Python-2.0", "PSF License Version 2", "psf license v2"),
    ("Unlicense", "The Unlicense", "unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
    ("Zlib", "zlib License", "zlib license"),
    ("Zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
     and to alter it and redistribute it freely""", "permission alter freely"),
]


_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either {} of the License, or (at your option) any later version"""


def _numbered(name: str, versions: str, notices: list[tuple[str, str]], short: str) -> list[tuple[str, str, str]]:
    """Templates for each version of a licence; a notice without a number stands for the last version.

    The ``short`` name, which may mean other things too, counts only with a number or a word of licensing.
    """
    notices = notices + [(f"Licensed under {short} {{}}", f"licensed {short}"), (f"Released under {short} {{}}", f"released {short}"),
                         (f"{short} License {{}}", f"{short} license")]
    last = versions.split()[-1]
    found = [(f"{name}-{last}", text.format(""), " ".join(terms(needed))) for text, needed in notices]
    for version in versions.split():
        number = f"version {version}"
        found += [(f"{name}-{version}", text.format(number), " ".join(terms(f"{needed} {number}")))
                  for text, needed in [*notices, (f"{short} {{}}", short)]]
    return found


def _templates() -> list[tuple[str, str, str]]:
    found = list(_PLAIN)
    for name, kind, versions in [("GPL", "", "1.0 2.0 3.0"), ("LGPL", "Library ", "2.0"), ("LGPL", "Lesser ", "2.1 3.0"),
                                 ("AGPL", "Affero ", "3.0")]:
        full = f"GNU {kind}General Public License"
        found += _numbered(name, versions, [(f"Licensed under the {full}, {{}}", full), (f"{full} {{}}", full),
                                            (_GNU.format(full, "{}"), full)], name)
    full = "GNU Free Documentation License"
    found += _numbered("GFDL", "1.1 1.2 1.3", [(f"Under the terms of the {full}, {{}}", full), (f"{full} {{}}", full)], "GFDL")
    for name, owner, versions in [("MPL", "Mozilla", "1.0 1.1 2.0"), ("EPL", "Eclipse", "1.0 2.0")]:
        full = f"{owner} Public License"
        found += _numbered(name, versions, [(f"Subject to the terms of the {full}, {{}}", full), (f"{full} {{}}", full)], name)
    found += _numbered("Apache", "1.0 1.1 2.0", [("Licensed under the Apache License, {}", "Apache License")], "Apache")
    for kind, long in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                       ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
        full = f"Creative Commons Attribution{long}"
        found += _numbered(f"CC-{kind}", "1.0 2.0 2.5 3.0 4.0",
                           [(f"Licensed under a {full} {{}} International License", full), (f"{full} {{}}", full)], f"CC {kind}")
    return found


#: Identifier, notice and needed terms of all licences, those with numbered versions too.
TEMPLATES = _templates()

#: Names of files whose notice holds for their directory and all below it.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"

#: Least cosine for a notice to count.
LEAST = 0.6

#: Words that a notice may have besides those of its template, such as an article.
SLACK = 2


@dataclass
class Template:
    licence: str
    needed: frozenset[str]
    size: int
    vector: dict[str, float]

    @property
    def firm(self) -> bool:
        """False if the licence has a version and the notice names none: that may be a mere mention."""
        return not self.licence[-1].isdigit() or any(re.match(r"v\d", term) for term in self.needed)


@dataclass
class NoticeIndex:
    """Template vectors, weighted by how rare each term is in the corpus."""

    idf: dict[str, float]

    def __post_init__(self) -> None:
        self.templates = []
        for name, text, needed in TEMPLATES:
            words = terms(text)
            self.templates.append(Template(name, frozenset(needed.split()), len(words), self._vector(words)))
        self.reach = max(template.size for template in self.templates)

    def _vector(self, words: list[str]) -> dict[str, float]:
        weights = {term: (1 + log(n)) * self.idf[term] for term, n in Counter(words).items() if term in self.idf}
        norm = sqrt(sum(w * w for w in weights.values())) or 1.0
        return {term: w / norm for term, w in weights.items()}

    def best(self, text: str | None) -> dict[str, object]:
        """The licence of the first firm notice in the text; none if no cosine reaches ``LEAST``.

        Licence texts name other licences further down, so nothing after that
        notice counts. Of the templates found up to its end, the one that needs
        most terms wins, then the closest.
        """
        found, rank, end = {"licence": None, "cosine": 0.0}, (0, 0.0), None
        if not text or not _ANCHOR.search(text.lower()):
            return found
        words = terms(text)
        for anchor in (k for k, word in enumerate(words) if word in ANCHORS):
            if end is not None and anchor >= end:
                break
            near = set(words[max(0, anchor - self.reach) : anchor + self.reach])
            vectors: dict[tuple[int, int], dict[str, float]] = {}
            for template in self.templates:
                if not template.needed <= near:
                    continue
                for start, size in ((start, size) for size in (template.size, template.size + SLACK)
                                    for start in range(max(0, anchor - size + 1), anchor + 1, max(1, size // 8))):
                    if (start, size) not in vectors:
                        vectors[start, size] = self._vector(words[start : start + size])
                    vector = vectors[start, size]
                    if not template.needed <= vector.keys():
                        continue
                    cosine = sum(weight * vector.get(term, 0.0) for term, weight in template.vector.items())
                    if cosine >= LEAST and (len(template.needed), cosine) > rank:
                        rank = len(template.needed), cosine
                        found = {"licence": template.licence, "cosine": cosine}
                        if end is None and template.firm:
                            end = start + size
        return found


def notice_index(texts: DataFrame) -> NoticeIndex:
    """Weights of the template terms from their frequency in all ``texts`` (one column).

    Words that no template has are left out of the vectors, so a notice is
    recognised within a longer line.
    """
    wanted = sorted({term for _, text, _ in TEMPLATES for term in terms(text)})
    known = set(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(known.intersection(terms(text.as_py() or "")))
                seen[""] += 1
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["term", "n"])

    counts = {row["term"]: row["n"] for row in texts.mapInArrow(count, "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = counts.get("", 0)
    return NoticeIndex({term: log((total + 1) / (counts.get(term, 0) + 1)) + 0.1 for term in wanted})


def licences(files: DataFrame, path: str = "path", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The licence of every file, and where it comes from.

    Returns the path, the columns ``keep``, ``licence`` (null if there is none),
    ``cosine`` of the notice, and ``origin``: ``own``, or the directory whose
    licence file holds. Among several licence files of a directory the closest
    to its template counts, then the first by name. Files without a path have
    only their own notice; null and empty texts have none. Repeated rows give
    repeated results; an empty table gives an empty result.
    """
    index = notice_index(files.select(text))
    notice = text_function("licence string, cosine double",
                           pa.struct([("licence", pa.string()), ("cosine", pa.float64())]), lambda: index.best)
    parts = F.split(F.col(path), "/")
    own = stored(files.select(F.col(path).alias("path"), *keep, notice(text).alias("n"))
                 .select("path", *keep, "n.*",
                         F.concat_ws("/", F.slice(parts, 1, F.size(parts) - 1)).alias("directory"),
                         F.element_at(parts, -1).alias("name")), "notices")
    licensed = (own.where(F.col("name").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
                .groupBy(F.col("directory").alias("above"))
                .agg(F.min_by(F.struct("licence", "cosine"), F.struct(-F.col("cosine"), "licence")).alias("held")))
    steps = F.split("directory", "/")
    inherited = (own.where("licence is null and path is not null").select("directory").distinct()
                 .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
                 .withColumn("above", F.concat_ws("/", F.slice(steps, 1, F.col("depth"))))
                 .join(licensed, "above").groupBy("directory")
                 .agg(F.max_by(F.struct("above", "held"), "depth").alias("nearest")))
    mine = F.col("licence").isNotNull()
    return own.join(inherited, "directory", "left").select(
        F.col("path").alias(path), *keep,
        F.coalesce("licence", "nearest.held.licence").alias("licence"),
        F.when(mine, F.col("cosine")).otherwise(F.col("nearest.held.cosine")).alias("cosine"),
        F.when(mine, "own").otherwise(F.col("nearest.above")).alias("origin"))
