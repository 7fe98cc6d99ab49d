"""Find the licence of each file from its notices, or from the nearest licence file above it.

Runs on DataFrame expressions alone. Whole licence files, the notice blocks of
all files and single notice lines become sparse TF-IDF vectors, and so do the
templates: full licence texts and standard headers for files and blocks, usual
one-line notices for lines. Each has the licence of the template with the highest
cosine. A file without a notice takes over the licence of the nearest ancestor
directory that holds a licence file.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import DataFrame, functions as F

from seatwise.llm.common import ascii_lower, materialize

# Usual one-line notices, by SPDX licence identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
# Standard headers of several lines.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]
TEXTS = Path(__file__).parent / "licence_texts"
# Licences whose texts aren't kept here. They are compared with the text of a near relative under their own name:
# licence, relative, the relative's name in its text, their own name there, and words that only they have.
RELATIVES = [
    ("AGPL-3.0", "GPL-3.0", "General Public License", "Affero General Public License", "remote network interaction through a computer network server"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", "-ShareAlike", "", ""),
    ("CC-BY-NC-4.0", "CC-BY-SA-4.0", "-ShareAlike", "-NonCommercial", "NonCommercial purposes only, not commercial advantage or monetary compensation"),
]
NOTICE = r"licen[sc]e|copyright|public domain|spdx-"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)([.-][a-z0-9.-]*)?\z"


def _terms(lines: DataFrame, key: str) -> DataFrame:
    """How often each term occurs in a line: ``key``, term, times."""
    words = F.regexp_extract_all(ascii_lower(F.col("line")), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))
    return lines.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg(F.count("*").alias("times"))


def match_notices(notices: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """The best template of each distinct ``line``: line_key, licence and similarity.

    Ties go to the first licence by name. Term weights fall with the number of
    lines and templates that hold a term. Lines below ``least`` are left out.
    """
    spark = notices.sparkSession
    lines = _terms(notices, "line_key")
    known = _terms(spark.createDataFrame(templates, "licence string, line string"), "licence")
    total = notices.count() + len(templates)
    spread = lines.select("term").union(known.select("term")).groupBy("term").agg((F.log(F.lit(total) / F.count("*")) + 1).alias("weight"))
    weighted = materialize(lines.join(spread, "term").select("line_key", "term", (F.col("times") * F.col("weight")).alias("x")), "notice-terms")
    against = known.join(spread, "term").select("licence", "term", (F.col("times") * F.col("weight")).alias("y"))
    against = against.join(against.groupBy("licence").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("size")), "licence")
    against = materialize(against.select("licence", "term", (F.col("y") / F.col("size")).alias("y")), "template-terms")
    return _closest(weighted, against.withColumn("template", F.lit(0)), least)


def full_texts() -> list[tuple[str, str]]:
    """Licence texts and standard headers, by SPDX licence identifier."""
    kept = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    like = [(licence, without_share_alike(kept[relative].replace(name, own).replace(name.upper(), own.upper())) + words)
            for licence, relative, name, own, words in RELATIVES]
    return HEADERS + list(kept.items()) + like


def without_share_alike(text: str) -> str:
    """``text`` without the paragraphs on sharing alike."""
    return "\n\n".join(part for part in text.split("\n\n") if not re.search("ShareAlike|BY-SA|Adapter's License You apply", part))


def match_texts(texts: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """The best template of each distinct text in ``line``: line_key, licence and similarity.

    Term weights fall with the number of templates that hold a term, so they don't
    depend on the other texts. Repeated terms count by the logarithm. A licence may
    have several templates.
    """
    known = texts.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, line string")
    terms, most = _terms(known, "template"), math.log(len(templates) + 1) + 1
    spread = materialize(terms.groupBy("term").agg((F.lit(most) - F.log(F.count("*") + 1)).alias("weight")), "text-weights")
    weigh = lambda rows, key, to: rows.join(F.broadcast(spread), "term", "left").select(
        key, "term", ((F.log("times") + 1) * F.coalesce("weight", F.lit(most))).alias(to))
    against = weigh(terms, "template", "y")
    sizes = against.groupBy("template").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("size"))
    against = against.join(sizes, "template").join(known.select("template", "licence"), "template")
    against = materialize(against.select("template", "licence", "term", (F.col("y") / F.col("size")).alias("y")), "text-terms")
    return _closest(materialize(weigh(_terms(texts, "line_key"), "line_key", "x"), "block-terms"), against, least)


def _closest(weighted: DataFrame, against: DataFrame, least: float) -> DataFrame:
    """The template of the highest cosine for each ``line_key``, from term weights."""
    lengths = weighted.groupBy("line_key").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    scores = (weighted.join(F.broadcast(against), "term").groupBy("line_key", "licence", "template").agg(F.sum(F.col("x") * F.col("y")).alias("dot"))
              .join(lengths, "line_key").withColumn("similarity", F.least(F.lit(1.0), F.round(F.col("dot") / F.col("length"), 9))))
    best = scores.where(F.col("similarity") >= least).groupBy("line_key").agg(F.min(F.struct(-F.col("similarity"), "licence", "similarity")).alias("best"))
    return best.select("line_key", "best.licence", "best.similarity")


def _is_licence_file():
    return F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)


def _notice_blocks():
    """The runs of paragraphs of ``text`` that each hold a notice."""
    paragraphs = F.split(F.regexp_replace("text", r"\x00", " "), r"\n[^\p{L}\p{N}]*\n")
    marked = F.transform(paragraphs, lambda p: F.when(F.lower(p).rlike(NOTICE), p).otherwise("\0"))
    return F.array_distinct(F.filter(F.split(F.array_join(marked, "\n"), r"\x00"), lambda block: F.lower(block).rlike(NOTICE)))


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.6) -> DataFrame:
    """The licence of each file.

    Needs ``doc_id``, ``path`` (with ``/``) and ``text``; other columns are
    ignored. All lines of a text are read. Returns, for every row: doc_id, path,
    licence, similarity (of the file's own notice, or of the licence file's) and
    found_in: ``file``, the directory it comes from, or null without a licence.
    A licence file counts as a whole if it is like a licence text; otherwise, and
    in other files, notice blocks count before single lines. A block is a run of
    paragraphs that each hold a notice; lines without letters and digits part them.
    Of several notices the most similar counts, then the first licence by name.
    Null or empty texts have no notice; a null path has no directories.
    """
    parts = F.split("path", "/")
    files = files.select("doc_id", "path", "text").withColumn("folder", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike(NOTICE))
    noted = materialize(files.select("doc_id", "path", "folder", F.array_distinct(F.when(F.col("text").isNotNull(), lines)).alias("lines"),
                                     F.when(F.lower("text").rlike(NOTICE), F.col("text")).alias("text")), "notices")
    noticed = noted.where("text is not null")
    whole = F.when(_is_licence_file(), F.array(F.struct(F.lit(0).alias("rank"), F.col("text").alias("line")))).otherwise(F.array())
    ranked = lambda parts, rank: F.transform(parts, lambda part: F.struct(F.lit(rank).alias("rank"), part.alias("line")))
    blocks = noticed.select("doc_id", "path", "folder", F.explode(F.concat(whole, ranked(_notice_blocks(), 1))).alias("part"))
    of_file = noticed.select("doc_id", "path", "folder", F.explode(ranked(F.col("lines"), 2)).alias("part"))
    found = []
    for parts, match, known in ((blocks, match_texts, full_texts()), (of_file, match_notices, templates or TEMPLATES)):
        parts = parts.select("doc_id", "path", "folder", "part.*").withColumn("line_key", F.sha2("line", 256))
        matched = materialize(match(parts.groupBy("line_key").agg(F.min("line").alias("line")), known, least), "matched-notices")
        found.append(parts.drop("line").join(matched, "line_key"))
    own = found[0].union(found[1]).groupBy("doc_id", "path", "folder").agg(F.min(F.struct("rank", -F.col("similarity"), "licence", "similarity")).alias("own"))
    own = materialize(own, "own-licences")
    above = (own.where(_is_licence_file()).groupBy(F.col("folder").alias("above"))
             .agg(F.min("own").alias("inherited")))
    steps = F.split("folder", "/")
    folders = noted.where("path is not null").select("folder").distinct().withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
    folders = folders.withColumn("above", F.array_join(F.slice(steps, 1, F.col("depth")), "/"))
    nearest = materialize(folders.join(above, "above").groupBy("folder").agg(F.max_by(F.struct("above", "inherited"), "depth").alias("from")), "folder-licences")
    own = own.select(F.col("doc_id").alias("_id"), F.col("path").alias("_path"), "own")
    return (noted.select("doc_id", "path", "folder").join(own, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
            .join(nearest, "folder", "left")
            .select("doc_id", "path", F.coalesce("own.licence", "from.inherited.licence").alias("licence"),
                    F.coalesce("own.similarity", "from.inherited.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), "file").otherwise(F.col("from.above")).alias("found_in")))
