"""Licences of files, from their own notices or the nearest licensed directory.

Passages of a file are compared with templates of known licences by the cosine
of their TF-IDF vectors, with one entry for each distinct word.  The words of the
templates are weighed by how many texts of the corpus have them; all other words
weigh as much as the rarest of these.  Of a file's passages that are similar
enough to a template, the one that shares most weight with its template decides,
so that a whole text counts before its opening words.  Passages and templates are of three levels, and a passage is
compared with templates up to its own level:

1. each line, with notices of one sentence;
2. the comment lines at the top of a file joined, each paragraph of them, and
   the whole file, also with licence texts and headers;
3. licence files and each of their paragraphs, also with titles of licences.

So a text that merely quotes a licence among other words doesn't have it.
Comment marks and copyright lines are left out.  A passage that speaks of no
licence, permission or redistribution is no notice.  Where a template names a
version, the passage must name the same.

A file without a licence takes that of the nearest directory above it that has a
licence file, found by joining paths.  If that file's licence isn't known, the
licence of the files below isn't either.

Null and empty texts have no notice.  A file without a path inherits nothing.
Rows with equal path and text get equal results.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm.stages import stored
from engagekit.llm.text_rules import word_array

# How each licence is usually stated in one sentence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}

# Standard licence texts and headers.
AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
         "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
         "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
         "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
         "DEALINGS IN THE SOFTWARE.")
MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
       "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
       "to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
MIT_NOTICE = ("The above copyright notice and this permission notice shall be included in all copies or substantial "
              "portions of the Software.")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
       "granted, provided that the above copyright notice and this permission notice appear in all copies.")
ISC_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
             "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
             "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
             "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
             "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
       "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
       "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
       "provided with the distribution.")
ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
               "promote products derived from this software without specific prior written permission.")
BSD_AS_IS = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
             "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
             "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
             "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
             "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
             "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
             "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
             "POSSIBILITY OF SUCH DAMAGE.")
APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
          "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
APACHE_AS_IS = ('Unless required by applicable law or agreed to in writing, software distributed under the License is '
                'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
                "See the License for the specific language governing permissions and limitations under the License.")
MPL = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
       "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
       "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
       "version.")
GNU_ONLY = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
            "version {} as published by the Free Software Foundation.")
GNU_AS_IS = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
             "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
             "You should have received a copy of the GNU {0} along with this program. If not, see "
             "http://www.gnu.org/licenses/.")
GNU_LICENCES = {               # name, version and date
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
TEXTS = {
    "MIT": [MIT[:MIT.index(" (the")], MIT, f"{MIT} {MIT_NOTICE} {AS_IS}"],
    "ISC": [ISC, f"{ISC} {ISC_AS_IS}"],
    "BSD-2-Clause": [BSD[:BSD.index(":")], BSD, f"{BSD} {BSD_AS_IS}"],
    "BSD-3-Clause": [ENDORSEMENT, f"{BSD} {ENDORSEMENT}", f"{BSD} {ENDORSEMENT} {BSD_AS_IS}"],
    "Apache-2.0": [APACHE, f"{APACHE} {APACHE_AS_IS}"],
    "MPL-2.0": [MPL],
} | {key: [GNU.format(*of), GNU_ONLY.format(*of), f"{GNU.format(*of)} {GNU_AS_IS.format(of[0])}"]
     for key, of in GNU_LICENCES.items()}
TITLES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
} | {key: [f"GNU {name} Version {version}", f"GNU {name} Version {version}, {date}"]
     for key, (name, version, date) in GNU_LICENCES.items()}

# Parts of words of which each template has one.
STEMS = ["licen", "permission", "redistribut"]
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
COMMENT_MARK = r"^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)"


def terms(passage: Column) -> Column:
    """Distinct lower-case words without the punctuation around them.

    A version is one word with what it's a version of: ``version-2``,
    ``by-sa-4``; a zero after its point doesn't count.
    """
    named = F.regexp_replace(F.lower(passage), r"\bv(?:ersion)?\.?\s*(?=[0-9])", "version ")
    one = F.regexp_replace(named, r"\b(version|(?:by|attribution)(?:-[a-z]+)*)\s+([0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?",
                           "$1-$2")
    return F.array_distinct(word_array(F.regexp_replace(one, r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)", " ")))


def template_vectors(files: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Unit vectors (licence, template, level, versions, term, weight), and the weight of each template word.

    ``files`` (text) are all texts of the corpus; ``versions`` is how many
    terms of the template name a version.
    """
    spark = files.sparkSession
    rows = [(licence, f"{level}.{n}", level, text) for level, known in enumerate((NOTICES, TEXTS, TITLES), 1)
            for licence, all_of in known.items() for n, text in enumerate(all_of)]
    templates = spark.createDataFrame(rows, "licence string, template string, level int, text string") \
        .withColumn("terms", terms(F.col("text"))) \
        .withColumn("versions", F.size(F.filter("terms", names_version))) \
        .select("licence", "template", "level", "versions", F.explode("terms").alias("term"))
    words = sorted({r["term"] for r in templates.collect()})
    inside = F.array_intersect(F.split(F.lower("text"), r"[\x00-\x2C\x3A-\x60\x7B-\x7F]+"), F.array(*map(F.lit, words)))
    counted = {r["term"]: r["count"] for r in files.select(F.explode(inside).alias("term"))
               .groupBy("term").count().collect()}
    total = max([1, *counted.values()])
    weights = {w: 1 + math.log((1 + total) / (1 + counted.get(w, 0))) for w in words}
    table = templates.join(F.broadcast(spark.createDataFrame(list(weights.items()), "term string, idf double")), "term")
    norms = table.groupBy("licence", "template").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("norm"))
    return table.join(F.broadcast(norms), ["licence", "template"]) \
        .select("licence", "template", "level", "versions", "term", (F.col("idf") / F.col("norm")).alias("weight")), weights


def names_version(term: Column) -> Column:
    return term.rlike(r"^(version|by|attribution)(-[a-z]+)*-[0-9]")


def top_comment(lines: Column) -> Column:
    """The comment lines, and blank ones between them, with which a file begins."""
    other = F.transform(lines, lambda line: ~line.rlike(COMMENT_MARK + r"|^\s*$"))
    end = F.array_position(other, True)
    return F.slice(lines, 1, F.when(end == 0, F.size(lines)).otherwise(end - 1).cast("int"))


def passages(files: DataFrame) -> DataFrame:
    """(file, level, passage): all passages of ``files`` (file, path, text) that may be notices."""
    def speaks(text: str | Column) -> Column:
        return reduce(or_, (F.contains(F.lower(text), F.lit(stem)) for stem in STEMS))

    def bare(lines: Column) -> Column:
        owned = F.filter(lines, lambda line: ~line.rlike(r"(?i)^\W*(copyright|\(c\)|©)\W*(\(c\)|©|[0-9]|$)"))
        return F.array_join(F.transform(owned, lambda line: F.regexp_replace(line, COMMENT_MARK, "")), "\n")

    def parts(text: Column) -> Column:
        return F.concat(F.array(text), F.split(text, r"\n[ \t\r]*\n"))

    likely = files.filter(speaks("text")).withColumn("lines", F.split("text", "\n")) \
        .withColumn("level", F.when(F.col("path").rlike(LICENCE_FILE), 3).otherwise(2))
    joined = F.when(F.col("level") == 3, parts(bare(F.col("lines")))) \
        .otherwise(F.concat(F.array(bare(F.col("lines"))), parts(bare(top_comment(F.col("lines"))))))

    def leveled(level: Column, texts: Column) -> Column:
        return F.transform(F.filter(texts, speaks), lambda text: F.struct(level.alias("level"), text.alias("passage")))

    return likely.select("file", F.explode(F.concat(leveled(F.lit(1), F.col("lines")), leveled(F.col("level"), joined)))
                         .alias("p")).select("file", "p.*")


def notices_of_files(files: DataFrame, min_cosine: float = 0.8) -> DataFrame:
    """(file, licence, cosine): the licence of each file that has a notice.

    ``files`` has (file, path, text).
    """
    vectors, weights = template_vectors(files)
    known = F.array(*map(F.lit, weights))
    idf = F.create_map(*[F.lit(x) for item in weights.items() for x in item])
    found = stored(passages(files).select("file", "level", terms(F.col("passage")).alias("terms"))
                   .select("file", "level", F.size("terms").alias("n_terms"),
                           F.array_sort(F.array_intersect("terms", known)).alias("known")), "notice_passages")
    inside = F.aggregate("known", F.lit(0.0), lambda total, t: total + idf[t] * idf[t])
    others = (F.col("n_terms") - F.size("known")) * max(weights.values()) ** 2
    likely = found.withColumn("inside", F.sqrt(inside)).withColumn("norm", F.sqrt(inside + others)) \
        .filter(F.col("inside") >= min_cosine * F.col("norm")) \
        .select("file", F.col("level").alias("up_to"), "known", "norm").distinct()
    passage = ["up_to", "known", "norm"]
    cosines = (likely.select(*passage).distinct().select(*passage, F.explode("known").alias("term"))
               .join(F.broadcast(vectors), "term").filter("level <= up_to")
               .groupBy(*passage, "licence", "template")
               .agg((F.sum(F.col("weight") * idf[F.col("term")]) / F.first("norm")).alias("cosine"),
                    (F.count_if(names_version(F.col("term"))) == F.first("versions")).alias("same_version"))
               .filter(F.col("same_version") & (F.col("cosine") >= min_cosine))
               .groupBy(*passage).agg(F.max(F.struct((F.col("cosine") * F.col("norm")).alias("shared"), "cosine", "licence"))
                                      .alias("best")))
    return likely.join(cosines, passage).groupBy("file").agg(F.max("best").alias("best")) \
        .select("file", "best.licence", "best.cosine")


def scan_licences(files: DataFrame, min_cosine: float = 0.8) -> DataFrame:
    """Every row of ``files`` (doc_id, path, text) with its licence.

    Returns doc_id, path, licence, cosine (null if inherited) and found_in: the
    path of the file that states the licence.
    """
    files = files.select("doc_id", "path", F.col("text").cast("string").alias("text")) \
        .withColumn("file", F.xxhash64("path", "text"))
    own = stored(notices_of_files(files.select("file", "path", "text"), min_cosine), "notices")
    known = stored(files.drop("text").join(own, "file", "left"), "own_licences")
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    licensed = stored(known.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("directory"))
                      .agg(F.min(F.struct(F.col("licence").isNull().alias("unknown"), "path", "licence"))
                           .alias("nearest")), "licence_files")
    # All directories are below the root, so its one row is not joined by path.
    root = licensed.filter("directory = ''").agg(F.first("nearest").alias("root"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (known.filter("licence is null and path is not null").select(directory.alias("directory")).distinct()
                 .select(F.col("directory").alias("below"), F.explode(above).alias("directory"))
                 .filter("directory != ''")
                 .join(licensed, "directory")
                 .groupBy("below").agg(F.max_by("nearest", F.length("directory")).alias("nearest")))
    return (known.withColumn("below", F.when(F.col("licence").isNull(), directory))
            .join(inherited, "below", "left").crossJoin(F.broadcast(root))
            .withColumn("nearest", F.coalesce("nearest", F.when(F.col("below").isNotNull(), F.col("root"))))
            .select("doc_id", "path", F.coalesce("licence", "nearest.licence").alias("licence"), "cosine",
                    F.when(F.col("licence").isNotNull(), F.col("path"))
                    .when(F.col("nearest.licence").isNotNull(), F.col("nearest.path")).alias("found_in")))
