"""Find documents and lines that are known licence texts or notices.

Texts are compared by the SHA-256 of a canonical form: lower case, without
copyright statements, with one spelling for words that have several, and with
punctuation and white space reduced to single spaces.  The digest of the whole
text and those of its lines are looked up in the digests of the known texts by
a hash join.  All of it runs as column expressions.

Long licences are in ``license_texts``, one file for each SPDX identifier.
"""

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.sources.tables import read_table

# Spellings that licence comparison treats as equal.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "copyright holder": "copyright owner",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "http": "https",
    "v2": "version 2",
    "v3": "version 3",
}

# What follows "copyright" or the list mark "(c)" where a line of licence wording begins with it; else a holder is named.
WORDING = (
    r"notices?|holders?|owners?|ownership|laws?|licen[cs]es?|and|or|of|on|in|to|for|if|is|are|any|under|you|disclaimer|permission"
    r"|interests?|resulting|treaty|statements?|doctrines|infringement|representations|patents?|trademarks?|line|also|the\W+(?:software|library|program|licen[cs]es?)"
)
STATEMENT = rf"(?m)^\W*((copyright\b|\(c\))(?![\".;]|\W+({WORDING})\b)|©|all rights reserved).*$"

FULL_TEXTS = Path(__file__).parent / "license_texts"
# Titles that may stand above texts which have none of their own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
}
# Short texts and common one-line notices by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
]


def canonical(text: Column) -> Column:
    """The form in which two copies of a licence are equal."""
    lines = F.regexp_replace(F.lower(text), STATEMENT, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, chosen in EQUIVALENT_WORDS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {chosen} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; NULL if nothing is left of the text."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of notices and full texts, these in each form in which they are usually given."""
    full = [(path.stem, path.read_text("utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt"))]
    # The appendix on how to apply the terms is often left out, with or without the line before it.
    ends = [(i, t, end) for i, t in full if (end := re.search("END OF TERMS AND CONDITIONS", t))]
    full += [(i, t[:cut]) for i, t, end in ends for cut in end.span()]
    # Points of a BSD licence are numbered or marked.
    full += [(i, re.sub(r"(?m)^\d\.", "*", t)) for i, t in full if i.startswith("BSD")]
    rows = KNOWN_TEXTS + full
    rows += [(i, f"SPDX-License-Identifier: {i}") for i in sorted({i for i, _ in rows})]
    rows += [(i, f"{title}\n\n{t}") for i, t in rows if "\n\n" in t for title in TITLES.get(i, ())]
    return spark.createDataFrame(rows, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license_id, line_licenses) for every document.

    ``license_id`` names the licence that the whole text is, else NULL;
    ``line_licenses`` lists those of single lines, sorted, or is empty.
    ``known`` holds license_id and text; for equal texts the smallest id counts.
    A NULL or empty text has no licence.  Rows that repeat a doc_id are returned
    once, with what any of them holds; rows without doc_id are one group too.
    """
    digests = known.select("license_id", digest(F.col("text")).alias("digest")).where("digest is not null")
    digests = digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    lines = F.filter(F.split("text", r"\r?\n"), lambda line: F.trim(line) != "")
    units = docs.select("doc_id", F.explode_outer(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("text")).alias("digest"))),
        F.coalesce(F.transform(lines, lambda l: F.struct(F.lit(False).alias("whole"), digest(l).alias("digest"))), F.array()),
    )).alias("unit")).select("doc_id", "unit.*")
    found = units.join(digests, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("line_licenses"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licence that it is, and the licences its lines declare."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"), known_licenses(spark))
