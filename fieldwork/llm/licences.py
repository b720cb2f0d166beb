"""Find the licence of each file: from notices in its text, or from a licence file above it.

Whole texts, comments, paragraphs and lines that may state a licence are compared with known licence
texts, file headers and notices by the cosine of their TF-IDF vectors. A file without a notice
inherits from the nearest directory with a licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices as files carry them, by SPDX id.
NOTICES = {
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Redistribution and use permitted under the BSD 2-Clause License",
    "BSD-3-Clause": "Redistribution and use permitted under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "ISC": "Released under the ISC License",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}

#: Title lines that tell a licence from one with nearly the same text.
TITLES = {"AGPL-3.0": "GNU Affero General Public License"}

_GNU = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General
Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more
details. You should have received a copy of the GNU {1}General Public License along with this program."""

#: Standard headers of source files, by SPDX id.
HEADERS = {
    "AGPL-3.0": _GNU.format(":", "Affero ", 3),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU.format(";", "", 2),
    "GPL-3.0": _GNU.format(":", "", 3),
    "LGPL-2.1": _GNU.replace("program", "library").format(";", "Lesser ", 2.1),
    "LGPL-3.0": _GNU.format(":", "Lesser ", 3),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

#: Every notice, header and licence text has one of these words; other passages are not compared.
MENTION = "(?i)licen[cs]e|redistribution|permission"
#: A statement that a licence does not apply, up to the end of its sentence or line.
DENIAL = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}(?:licen[cs]ed|released|distributed|available|covered|published)\s+under\b(?:[^.\r\n]|\.(?=\S))*+"
#: Weight of a word that no template has.
UNKNOWN = 1.0
LEAST_COSINE = 0.6
LICENCE_FILES = ("LICENSE", "LICENCE", "COPYING", "LICENSE.TXT", "LICENSE.MD")
#: Files that hold for their folder only if they state a known licence.
NOTICE_FILES = ("NOTICE",)


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9-]+(?=[^0-9]|$)|[^a-z0-9.-]+|\.$"), lambda t: t != "")


def _passages(text: Column) -> Column:
    """The text and its comments, paragraphs and lines, as far as they may state a licence."""
    comments = F.split(F.regexp_replace(text, r"(?m)^[ \t]*+(?!#|//|/?\*|;|--|%)[^\r\n]*+$", "\x01"), "\x01")
    blocks = F.regexp_extract_all(text, F.lit(r"/\*[\s\S]*?\*/|<!--[\s\S]*?-->"), F.lit(0))
    parts = F.concat(F.array(text), comments, blocks, F.split(text, r"\r?\n[ \t]*\r?\n"), F.split(text, r"[\r\n]+"))
    return F.when(text.rlike(MENTION), F.array_distinct(F.filter(parts, lambda p: p.rlike(MENTION)))).otherwise(F.array().cast("array<string>"))


def _templates() -> list[tuple[int, str, str]]:
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in resources("fieldwork.llm").joinpath("licence_texts").iterdir()]
    return [(i, *t) for i, t in enumerate(sorted([*NOTICES.items(), *TITLES.items(), *HEADERS.items(), *texts]))]


def _counted(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key, term, tf`` with the logarithmic frequency of each term."""
    terms = rows.select(key, F.explode(_terms(F.col(text))).alias("term"))
    return terms.groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def match_notices(passages: DataFrame) -> DataFrame:
    """``code, licence, cosine`` for each distinct ``code, passage`` that is close enough to a template.

    Words weigh by how few templates have them, so a match does not depend on the other passages. Of
    equally close licences the first by name wins.
    """
    templates = _templates()
    known = passages.sparkSession.createDataFrame(templates, "template int, licence string, body string")
    theirs = _counted(known, "template", "body")
    rare = theirs.groupBy("term").agg(F.log((len(templates) + 1) / F.count("*")).alias("idf"))
    theirs = theirs.join(rare, "term").select("template", "term", "idf", (F.col("tf") * F.col("idf")).alias("v"))
    own = theirs.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("own"))
    theirs = theirs.join(own, "template").join(known.select("template", "licence"), "template")
    theirs = theirs.groupBy("term", "idf").agg(F.collect_list(F.struct("template", "licence", (F.col("v") / F.col("own")).alias("v"))).alias("in"))
    ours = _counted(passages.dropDuplicates(["code"]), "code", "passage").join(theirs, "term", "left")
    ours = ours.withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(UNKNOWN)))
    norms = ours.groupBy("code").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = ours.select("code", "w", F.inline("in")).groupBy("code", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    close = dots.join(norms, "code").withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= LEAST_COSINE)
    best = close.groupBy("code").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("best"))
    return best.select("code", F.col("best.licence").alias("licence"), (-F.col("best.c")).alias("cosine"))


def licences(files: DataFrame) -> DataFrame:
    """``path, licence, cosine, found_in`` for every row of ``files(path, text)``.

    ``found_in`` is the path of the file that states the licence: the file itself, or the licence file
    of the nearest directory that has one. If that file's terms are none of the known ones, ``licence``
    and ``cosine`` are null, whatever directories further up say. All three are null where there is no
    licence file. Null texts hold no notice; null paths inherit nothing. Paths are unique but for null ones.
    """
    files = files.select("path", "text")
    text = F.regexp_replace("text", DENIAL, "")
    stated = files.select("path", F.explode(_passages(text)).alias("passage"))
    stated = stated.withColumn("code", F.xxhash64("passage"))
    stated = stated.select("path", "code").join(match_notices(stated.select("code", "passage")), "code")
    own = stated.groupBy("path").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("own"))
    own = own.select("path", F.col("own.licence").alias("licence"), (-F.col("own.c")).alias("cosine"))
    parts = F.split("path", "/")
    name, depth = F.upper(F.element_at(parts, -1)), F.size(parts) - 1
    at_top = files.select("path").join(own, "path", "left").where(name.isin(*LICENCE_FILES) | name.isin(*NOTICE_FILES) & F.col("licence").isNotNull())
    at_top = at_top.withColumn("folder", F.array_join(F.slice(parts, 1, depth), "/"))
    at_top = at_top.groupBy("folder").agg(F.min(F.struct(F.col("licence").isNull(), "path", "licence", "cosine")).alias("above"))
    above = files.select("path", F.explode(F.transform(F.sequence(F.lit(0), depth), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))).alias("f"))
    above = above.select("path", "f.*").join(at_top, "folder").groupBy("path").agg(F.max_by("above", "depth").alias("above"))
    found = files.select("path").join(own, "path", "left").join(above, "path", "left")
    return found.select(
        "path",
        F.coalesce("licence", "above.licence").alias("licence"),
        F.coalesce("cosine", "above.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("found_in"),
    )
