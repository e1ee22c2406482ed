"""Finding licences by the digest of a text's canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent.llm.licence_texts import LICENCES
from textcurrent.sources.tables import read_table

# Spellings and terms that licence stewards count as the same, in canonical form.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("fulfil ", "fulfill "), ("http www", "https www"),
]
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?:copyright\b[^\n]*(?:[12]\d{3}|©|\(c\))|©|\(c\))[^\n]*"
                  r"|all rights reserved[^\p{L}\n]*)$")


def canonical_lines(text: Column) -> Column:
    """Lower-case words separated by single spaces, line by line, without copyright lines."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for found, wanted in EQUIVALENT:
        plain = F.replace(plain, F.lit(found), F.lit(wanted))
    return plain


def digest(canonical: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical, r"\s+", " ")), 256)


def known_digests(licences: DataFrame) -> DataFrame:
    """``(licence, digest)`` of the known texts in ``licences (licence, text)``."""
    return (licences.select("licence", digest(canonical_lines(F.col("text"))).alias("digest"))
            .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Report the licences whose text or notice a document holds.

    Takes ``docs (doc_id, text)`` and known ``licences (licence, text)``; returns one row per
    document: ``doc_id``, ``licence`` (that whose text is the whole document, else null; the
    first by name if several share a text), ``notices`` (sorted licences whose text stands as
    a line of its own) and ``canonical_sha256``. Letter case, punctuation, white space,
    copyright lines and equivalent spellings make no difference. Null and empty texts have no
    licence. Documents are told apart by ``doc_id``; repeated rows give one.

    The lines of a document meet the known digests before anything is shuffled, and only what
    they matched is summed up per document.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical"))
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("canonical").alias("unit"))),
                     F.transform(F.split("canonical", "\n"),
                                 lambda line: F.struct(F.lit(False).alias("whole"), line.alias("unit"))))
    parts = (lines.select("doc_id", F.inline(units))
             .select("doc_id", "whole", digest(F.col("unit")).alias("digest")))
    found = parts.join(known_digests(licences), "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        F.max(F.when(F.col("whole"), F.col("digest"))).alias("canonical_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document, by the texts and notices of common licences."""
    pairs = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                      for name, text in LICENCES))
    known = spark.range(1).select(F.inline(pairs))
    return scan_licences(read_table(spark, data_dir, "documents"), known)
