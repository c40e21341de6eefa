"""Licences recognised by the digest of their canonical text.

A text is made canonical: lower case, punctuation and line layout removed, copyright
statements left out, and equivalent spellings made one.  Its digest is then looked up among the
digests of known licences with one hash join.  Two kinds of entire texts are looked up: the
document as a whole, and each of its lines, since a document mostly states its licence in
a line of its own.

The known texts are the files in ``license_texts`` and ``NOTICES``.  They are a fixed list, so
Spark can send their digests to every task.  All steps are DataFrame functions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual one-line notices of licences.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Spellings that mean the same in a licence.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement", "merchantibility": "merchantability"}
#: Stands for a copyright mark at the start of a line; a character without a meaning of its own.
_MARKED = "\ue000"
#: How notices and texts without a title begin: there a copyright statement ends, wherever its holder has full stops.
_OPENING = r"\b(?:all rights reserved|(?:released|licensed) under|this work is licensed|spdx-license|permission (?:is hereby|to use)|redistribution and use)"
#: A mark with years or a second mark is a statement up to an opening or the line's end; a mere word "copyright" only before an opening.
_STATEMENT = (
    rf"{_MARKED}(?:(?:(?:copyright\s*)?(?:©|\(c\)(?=[\s,:]*[\d<\[{{]))|copyright\s*(?:\(c\)|(?=[\s,:]*[\d<\[{{])))[^\n]*?(?={_OPENING}|\n|\z)"
    rf"|[^\n]*?(?={_OPENING}))"
)


def _canonical_lines(text: Column) -> Column:
    """The canonical lines of a text.  Those that started with a copyright mark start with ``_MARKED``, with two for a statement."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n©]*(?=copyright|\(c\)|©)", _MARKED)
    plain = F.regexp_replace(plain, _STATEMENT, _MARKED * 2)
    plain = F.regexp_replace(plain, rf"[^\p{{L}}\p{{N}}\n{_MARKED}]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def _digests(text: Column) -> Column:
    """(scope, digest) of the whole text and of each different line; none without words.

    The whole text counts without its copyright statements; without their lines, since "All
    rights reserved." may follow them in a text of any licence; and without every line that
    starts with a copyright mark, since a statement may lack years.
    """
    digests = lambda scope, own: F.transform(F.array_distinct(own), lambda x: F.struct(F.lit(scope).alias("scope"), F.sha2(x, 256).alias("digest")))
    filled = lambda own: F.array_remove(own, "")
    left = lambda lines: filled(F.transform(lines, lambda line: F.trim(F.replace(line, F.lit(_MARKED), F.lit(" ")))))
    whole = lambda lines: F.array_join(left(lines), " ")
    without = lambda lines, mark: F.filter(lines, lambda line: ~line.startswith(mark))
    wholes = lambda lines: filled(F.array(whole(lines), whole(without(lines, _MARKED * 2)), whole(without(lines, _MARKED))))
    both = lambda lines: F.concat(digests("document", wholes(lines)), digests("line", left(lines)))
    return F.transform(F.array(_canonical_lines(text)), both)[0]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, digest) of every known licence text and notice."""
    files = [f for f in resources.files("retailstar.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    # Behind a "~" stands which wording of the licence a file has.
    texts = [(f.name.removesuffix(".txt").partition("~")[0], f.read_text(encoding="utf-8")) for f in files] + [(name, text) for name, own in NOTICES.items() for text in own]
    known = spark.createDataFrame(sorted(texts), "license string, text string")
    return known.select("license", F.explode(_digests(F.col("text"))).alias("d")).where("d.scope = 'document'").select("license", "d.digest").distinct()


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, license, scope) for every licence that a document is or states.

    ``scope`` is ``document`` if the whole text is the licence, else ``line``.  Documents
    without a known licence, null and empty texts have no row; repeated rows count once.
    """
    digests = docs.select(F.col(id_column).alias(id_column), F.explode(_digests(F.col(text_column))).alias("d"))
    known = F.broadcast(known_licenses(docs.sparkSession))  # a fixed list
    found = digests.select(id_column, "d.scope", "d.digest").join(known, "digest")
    return found.groupBy(id_column, "license").agg(F.min("scope").alias("scope"))
