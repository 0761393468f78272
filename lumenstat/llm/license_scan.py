"""Find the license of every file, its own or its directory's.

Candidates are the parts of a file that speak of rights: single lines,
paragraphs and wholes of comments, and those of files named as licenses.  So
a header counts as one notice however its lines are wrapped.  Each distinct candidate is compared once with
license notices, by the cosine of TF-IDF vectors whose term frequencies count
all candidates of all files.  A file without a notice of its own inherits from
the nearest directory above it that holds a license file.

Rules for odd rows: a null text has no notice; a file without a path keeps its
own notice, has no directory and inherits nothing; long texts are read whole; of several notices the most similar one
counts, then the first in name order; rows that repeat a path are one file for
the result's license but stay as many rows; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.session import cut_lineage

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF "
    "THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_NO_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)

#: License notices as their publishers recommend them, and the titles of license texts, by SPDX identifier.
NOTICES: list[tuple[str, str]] = [
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD.format(_NO_NAMES)),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

_RIGHTS = r"(?i)licen[cs]e|copyright|rights reserved|related rights|hereby granted|redistribut|spdx"
_LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying|copyright|notice)([._-].*)?$"
#: What comment lines begin with; within a text such a line then begins with one control character.
_COMMENT_MARK = r"(?:[#;%]+|//+!?|/?\*+/?|--+|<!--+)"
_MARK, _END = "\x01", "\x02"
_TERM = r"[a-z0-9]+(?:[.+-][a-z0-9]+)*"


def directory(path: Column) -> Column:
    """All of a path before its last slash; '' for a file at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _candidates(text: Column, is_license: Column) -> Column:
    """The lines of a text that speak of rights, and such paragraphs and wholes
    of its comments or, in a license file, of all its text."""
    marked = F.regexp_replace(text, rf"(?m)^[ \t]*{_COMMENT_MARK}[ \t]*", _MARK)
    comments = F.regexp_replace(F.regexp_replace(marked, rf"(?m)^[^{_MARK}\r\n].*$", _END), _MARK, "")
    others = F.regexp_replace(marked, rf"(?m)^{_MARK}.*$", "")
    paragraphs = F.split(F.concat_ws("\n\n", F.replace(comments, F.lit(_END), F.lit("\n")), F.when(is_license, others)), r"\r?\n[ \t\r]*\n")
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(F.split(text, r"\r?\n"), paragraphs, F.split(comments, _END), whole)
    return F.filter(F.transform(parts, lambda p: F.trim(F.regexp_replace(p, r"\s+", " "))), lambda p: p.rlike(_RIGHTS))


def _terms(notices: DataFrame) -> DataFrame:
    """``notice``, ``n``, ``term`` and how often the notice has it."""
    found = F.regexp_extract_all(F.lower("notice"), F.lit(_TERM), F.lit(0))
    return notices.select("notice", "n", F.explode(found).alias("term")).groupBy("notice", "n", "term").agg(
        F.count(F.lit(1)).alias("times")
    )


def _unit_vectors(terms: DataFrame, key: str) -> DataFrame:
    """Weights of the terms of each ``key``, scaled to length 1."""
    length = terms.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return terms.join(length, key).select(key, "term", (F.col("weight") / F.col("length")).alias("weight"))


def match_notices(notices: DataFrame, min_cosine: float = 0.7) -> DataFrame:
    """``notice``, ``license`` and ``cosine`` for the notices that match one.

    ``notices`` has each distinct ``notice`` and its count ``n``.
    """
    spark = notices.sparkSession
    terms = cut_lineage(_terms(notices))
    total = notices.agg(F.sum("n")).first()[0] or 0
    spread = terms.groupBy("term").agg(F.sum("n").alias("held"))
    known = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(NOTICES)], "no int, license string, notice string")
    rarity = F.log(1 + F.lit(float(total + len(NOTICES))) / (F.coalesce("held", F.lit(0)) + 1))

    texts = _unit_vectors(terms.join(spread, "term").withColumn("weight", F.col("times") * rarity), "notice")
    words = _terms(known.select("notice", F.lit(1).alias("n")))
    models = _unit_vectors(words.join(spread, "term", "left").withColumn("weight", F.col("times") * rarity), "notice")
    models = known.join(models, "notice").select("no", "license", "term", F.col("weight").alias("model_weight"))
    cosines = (
        texts.join(F.broadcast(models), "term")  # as many rows as NOTICES has terms
        .groupBy("notice", "no", "license")
        .agg(F.sum(F.col("weight") * F.col("model_weight")).alias("cosine"))
        .where(F.col("cosine") >= min_cosine)
    )
    best = F.min_by("license", F.struct(-F.round("cosine", 9), "license"))
    return cosines.groupBy("notice").agg(best.alias("license"), F.max("cosine").alias("cosine"))


def _nearest(licensed: DataFrame, directories: DataFrame) -> DataFrame:
    """``dir`` and the ``license`` and ``from_dir`` it inherits: the license
    of the longest of its own prefixes that has one."""
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    pairs = directories.select("dir", F.explode(F.array_distinct(above)).alias("from_dir"))
    return pairs.join(licensed, "from_dir").groupBy("dir").agg(
        F.max_by(F.struct("license", "from_dir"), F.length("from_dir")).alias("up")
    ).select("dir", "up.license", "up.from_dir")


def scan(files: DataFrame, min_cosine: float = 0.7) -> DataFrame:
    """One row per row of ``files`` (``path``, ``text``): ``path``,
    ``license``, ``cosine`` of its own notice, and ``from_dir``, the directory
    it inherits the license from.  All three are null where nothing is found."""
    is_license = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(_LICENSE_FILE), F.lit(False))
    file = F.coalesce("path", F.concat(F.lit("\n"), F.sha2("text", 256)))  # a file without a path is known by its text
    candidates = cut_lineage(
        files.where(F.col("text").rlike(_RIGHTS) | is_license)
        .select(
            "path", file.alias("file"), is_license.alias("is_license"),
            F.explode(F.array_distinct(_candidates(F.col("text"), is_license))).alias("notice"),
        )
        .where("notice is not null")
    )
    matched = match_notices(candidates.groupBy("notice").agg(F.count(F.lit(1)).alias("n")), min_cosine)
    first = F.struct(-F.round("cosine", 9), "license")
    own = cut_lineage(
        candidates.join(matched, "notice").groupBy("path", "file", "is_license").agg(
            F.min_by("license", first).alias("license"), F.max("cosine").alias("cosine")
        )
    )
    holders = own.where("is_license and path is not null").withColumn("from_dir", directory(F.col("path")))
    licensed = holders.groupBy("from_dir").agg(F.min_by("license", first).alias("license"))
    paths = files.select("path", file.alias("file"), directory(F.col("path")).alias("dir"))
    inherited = _nearest(licensed, paths.select("dir").where("dir is not null").distinct())
    own = own.select("file", F.col("license").alias("own_license"), "cosine")
    return (
        paths.join(own, "file", "left")
        .join(inherited, "dir", "left")
        .select("path", F.coalesce("own_license", "license").alias("license"), "cosine",
                F.when(F.col("own_license").isNull(), F.col("from_dir")).alias("from_dir"))
    )
