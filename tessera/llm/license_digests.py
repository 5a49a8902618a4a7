"""Licence detection by digests of canonical texts.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line, but not in their words. Texts are brought to one canonical
form, and its digest is joined to the digests of known licences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

#: Short licences by SPDX identifier, and the notices that stand for licences.
_SHORT: dict[str, tuple[str, ...]] = {
    "0BSD": (f"{_ISC_GRANT}.{_ISC_WARRANTY}",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"),
    "ISC": (f"{_ISC_GRANT}{_ISC_NOTICE}{_ISC_WARRANTY}", f"ISC License\n{_ISC_GRANT}{_ISC_NOTICE}{_ISC_WARRANTY}"),
    "MIT": (_MIT, f"MIT License\n{_MIT}", f"The MIT License (MIT)\n{_MIT}", "Released under the MIT License.", "SPDX-License-Identifier: MIT"),
}
_END = "END OF TERMS AND CONDITIONS"


def _full_texts() -> dict[str, tuple[str, ...]]:
    """The texts of the folder ``licenses``, whose names are SPDX identifiers, with ``_`` before a variant.

    Many copies leave out the appendix that tells how to apply the licence, or the line that ends the terms.
    """
    texts: dict[str, tuple[str, ...]] = {}
    for file in sorted((files("tessera.llm") / "licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        texts[name] = (*texts.get(name, ()), text, *((terms + end, terms) if end else ()))
    return texts


_FULL = _full_texts()
#: Licences by SPDX identifier: full texts, and the notices that stand for them.
LICENSES: dict[str, tuple[str, ...]] = {name: _SHORT.get(name, ()) + _FULL.get(name, ()) for name in sorted({*_SHORT, *_FULL})}

#: Spellings that mean the same, each with the one that is kept.
SPELLINGS = (("licence", "license"), ("authorisation", "authorization"), ("organisation", "organization"), ("http://", "https://"), ("&", " and "))
#: Without a copyright sign it takes a year to tell such a line from one of the licence that begins alike.
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright[ \t]*(?:\(c\)|©)|©)[^\n]*|(?:copyright\b|\(c\))[^\n]*\d{4}[^\n]*)$|^[^\p{L}\p{N}\n]*all rights reserved\W*$"


def canonical_lines(text: Column) -> Column:
    """The canonical form of every line; copyright lines become empty."""
    body = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, "")
    for spelling, kept in SPELLINGS:
        body = F.replace(body, F.lit(spelling), F.lit(kept))
    return F.transform(F.split(F.regexp_replace(body, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda x: F.trim(x))


def whole(lines: Column) -> Column:
    """Canonical lines joined to one text, wherever its lines were broken."""
    return F.array_join(F.filter(lines, lambda x: x != ""), " ")


def known_digests(spark: SparkSession, licenses: Mapping[str, Sequence[str]] = LICENSES) -> DataFrame:
    """``digest`` and ``license`` of every known text; of equal texts the first name stays."""
    rows = [(name, text) for name, texts in licenses.items() for text in texts]
    texts = spark.createDataFrame(rows, "license string, text string")
    return texts.groupBy(F.sha2(whole(canonical_lines(F.col("text"))), 256).alias("digest")).agg(F.min("license").alias("license"))


def license_matches(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known licences that each document is, or has as a line.

    Returns one row for each row of ``docs``, also where ids are null or repeat:
    ``id_col``, ``license`` if the entire text is a known one,
    else null, and ``notices``, the sorted licences whose text is one of its
    lines. Null and empty texts match nothing. ``known`` is a list that people
    keep, small enough to be sent to every executor.
    """
    lines = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), canonical_lines(F.col(text_col)).alias("lines"))
    texts = lines.select(
        id_col, "row", F.explode(F.array_append(F.transform("lines", lambda x: F.struct(x.alias("body"), F.lit(False).alias("entire"))), F.struct(whole(F.col("lines")).alias("body"), F.lit(True).alias("entire")))).alias("text")
    )
    found = texts.select(id_col, "row", "text.entire", F.sha2("text.body", 256).alias("digest")).join(F.broadcast(known), "digest", "left")
    return found.groupBy(id_col, "row").agg(
        F.max(F.when(F.col("entire"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("notices"),
    ).drop("row")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences of all documents."""
    return license_matches(read_table(spark, base, "documents"), known_digests(spark))
