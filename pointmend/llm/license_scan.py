"""Known licences in documents, by digests of canonical text.

A licence's wording is fixed, but its case, punctuation, line breaks, spelling
and copyright lines vary from copy to copy. A canonical form takes these away,
and equal digests of it mean the same licence. Whole documents, their
paragraphs and their lines are each looked up entire, in one join with the
known digests, which are a few hundred rows. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmend.llm.licenses import NAMES, TEXTS, full_texts

# Equivalent spellings, after lower-casing.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("organisation", "organization"), ("favour", "favor"), ("https ", "http ")]
# What follows "copyright" where a licence speaks of it. A wrapped line may start there; it names no year or holder and stays.
WORDING = (
    r"notices?|holders?|owners?|ownership|laws?|licenses?|interests?|lines?|disclaimers?|statements?|permissions?|treaty|doctrines|patent|resulting"
    r"|and|or|on|in|of|to|if|are|also|like|those|related|the (?:software|library)"
)
COPYRIGHT_LINE = rf"(?m)^ ?(?:copyright(?= [^\n])(?! (?:{WORDING})\b)|c (?:19|20)\d\d|all rights reserved)\b[^\n]*$"
NOTICE = r"(?:(?:this|the) \w+(?: \w+)? is )?(?:dual )?(?:licensed|released|distributed|published|made available|available) under (?:the )?(?:terms of )?(?:the )?"
LEAD = rf"^(?:spdx license identifier |{NOTICE})"


def canonical_lines(text: Column) -> Column:
    """Lower-cased words with one space between them, line by line, without copyright lines and with one spelling."""
    named = F.replace(F.lower(text), F.lit("©"), F.lit(" copyright "))
    plain = F.regexp_replace(named, r"[^\p{L}\p{N}\n]+", " ")
    for old, new in SPELLINGS:
        plain = F.replace(plain, F.lit(old), F.lit(new))
    return F.regexp_replace(plain, COPYRIGHT_LINE, "")


def digest(lines: Column) -> Column:
    """The digest of some canonical lines read as one text, without the words that lead in a licence's name."""
    joined = F.trim(F.regexp_replace(lines, r"[ \n]+", " "))
    return F.md5(F.regexp_replace(joined, LEAD, "").cast("binary"))


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license), each digest once."""
    texts = TEXTS + full_texts() + [(license, name) for license, names in NAMES for name in names]
    rows = spark.createDataFrame(texts, "license string, text string")
    return rows.groupBy(digest(canonical_lines(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, license, scope, place) of every known licence that is the whole of a text, paragraph or line.

    ``scope`` is 'text', 'paragraph' (of more than one line) or 'line', and
    ``place`` its number from 0 among the text's blocks or lines that are left
    without copyright lines. A text of one paragraph is looked up as such, a
    paragraph of one line as a line. Null and empty texts hold none.
    """
    lines = F.col("lines")
    blocks = F.split(lines, r"\n ?(?:\n ?)+")
    units = F.concat(
        F.when(lines.rlike(r"\n ?\n"), F.array(_unit("text", F.lit(0), lines))).otherwise(F.array().cast("array<struct<scope:string,place:int,digest:string>>")),
        F.filter(
            F.transform(blocks, lambda b, i: F.when(F.contains(F.trim(b), F.lit("\n")), _unit("paragraph", i, b))), lambda u: u.isNotNull()
        ),
        F.transform(F.split(lines, "\n"), lambda x, i: _unit("line", i, x)),
    )
    found = (
        docs.select(F.col(id_column).alias("doc_id"), canonical_lines(F.col(text_column)).alias("lines"))
        .select("doc_id", F.explode(units).alias("unit"))
        .select("doc_id", "unit.*")
    )
    return found.join(F.broadcast(known_digests(docs.sparkSession)), "digest").select("doc_id", "license", "scope", "place")


def _unit(scope: str, place: Column, lines: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), place.cast("int").alias("place"), digest(lines).alias("digest"))
