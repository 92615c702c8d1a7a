"""Licence scan: canonical digests of whole texts and lines, joined to known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.license_texts import DIGESTS, NAMES, NOTICES, TEXTS

# Equivalent spellings, applied in this order to lower-case words.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "licencing": "licensing",
    "sublicence": "sublicense",
    "sublicences": "sublicenses",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "favour": "favor",
    "organisation": "organization",
    "copyright owner": "copyright holder",
    "v 2": "version 2",
    "v2": "version 2",
    "v 3": "version 3",
    "v3": "version 3",
    "http": "https",
}
# A copyright line in canonical words: the mark or word, and a year.
_COPYRIGHT = r"^(copyright|c) (.* )?(\d{4}|yyyy|year)( .*)?$|^all rights reserved$"
# A title in canonical words: a line made of nothing but names of licences, and words, numbers and dates around them.
_TITLE = (
    r"^((the|a|full|text|of|and|terms|license|licenses|licence|licences|copying|version|v\d*|\d+|or|later|clause|new|old|revised"
    r"|simplified|modified|original|open|source|software|free|public|domain|general|lesser|library|affero|international|legal"
    r"|code|spdx|identifier|only|mit|x11|expat|isc|0bsd|zero|bsd|apache|gnu|a?l?gpl|gplv\d|lgplv\d|agplv\d|mozilla|mpl|creative"
    r"|commons|cc|cc0|by|sa|attribution|sharealike|universal|january|june|november|february|march|http|https|www|org)( |$))+$"
)


def _plain(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits as one space."""
    marked = F.replace(F.lower(text), F.lit("©"), F.lit("(c)"))
    return F.trim(F.regexp_replace(marked, r"[^\p{L}\p{N}]+", " "))


def _spelled(words: Column) -> Column:
    """One spelling for equivalent words."""
    out = F.concat(F.lit(" "), words, F.lit(" "))
    for old, new in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(out)


def _lines(text: Column) -> Column:
    """The canonical lines of a text, without copyright lines and empty ones."""
    lines = F.transform(F.split(text, "\n"), _plain)
    return F.filter(lines, lambda x: (x != "") & ~((F.length(x) < 300) & x.rlike(_COPYRIGHT)))


def _untitled(lines: Column) -> Column:
    """Canonical lines without the titles that they begin with."""
    first = F.array_position(F.transform(lines, lambda x: (F.length(x) < 100) & x.rlike(_TITLE)), F.lit(False))
    return F.when(first == 0, F.slice(lines, 1, 0)).otherwise(F.slice(lines, F.greatest(first, F.lit(1)).cast("int"), F.size(lines)))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Digests of the known licence texts and notices: ``digest``, ``license``, ``n_chars``."""
    known = list(TEXTS.items())
    known += [(license, notice.format(name)) for license, names in NAMES.items() for name in names for notice in NOTICES]
    rows = F.array(*[F.struct(F.lit(a).alias("license"), F.lit(b).alias("text")) for a, b in known])
    canonical = _spelled(F.concat_ws(" ", _lines(F.col("row.text"))))
    long = [(digest, license, n) for license, digests in DIGESTS.items() for digest, n in digests]
    long_rows = F.array(*[F.struct(F.lit(d).alias("digest"), F.lit(a).alias("license"), F.lit(n).alias("n_chars")) for d, a, n in long])
    return (
        spark.range(1)
        .select(F.explode(rows).alias("row"))
        .select("row.license", canonical.alias("text"))
        .select(F.sha2("text", 256).alias("digest"), "license", F.length("text").alias("n_chars"))
        .union(spark.range(1).select(F.inline(long_rows)))
        .groupBy("digest")
        .agg(F.min("license").alias("license"), F.max("n_chars").alias("n_chars"))
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents, and lines of documents, that are a known licence text or notice.

    Texts are compared whole by digest after case, punctuation, copyright lines
    and equivalent spellings are evened out, as they are and without the titles
    above them.  Returns one row per input row: the
    id, ``license`` (of the whole text, or NULL), ``notices`` (sorted licences of
    single lines, each once) and ``licensed``.  A missing or empty text has none.
    Rows that share an id, or have none, share their findings.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    known = known_licenses(spark)
    # The table of known texts is part of the library, so its size is fixed.
    longest = known.agg(F.max("n_chars")).first()[0]
    room = 2 * longest  # spellings may shorten a text, by less than half
    lines = docs.select(F.col(id_col).alias("id"), _lines(F.col(text_col)).alias("lines")).withColumn("untitled", _untitled(F.col("lines")))
    whole = lambda x: F.struct(F.lit(True).alias("whole"), F.concat_ws(" ", x).alias("words"))
    untitled = F.when(F.size("untitled") < F.size("lines"), F.array(whole("untitled"))).otherwise(F.array())
    each = F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("words")))
    units = (
        lines.select("id", F.explode(F.concat(F.array(whole("lines")), untitled, each)).alias("unit"))
        .where(F.length("unit.words").between(1, room))
        .select("id", "unit.whole", F.sha2(_spelled(F.col("unit.words")), 256).alias("digest"))
    )
    found = (
        units.join(F.broadcast(known.select("digest", "license")), "digest")
        .groupBy(F.col("id").alias("found_id"))
        .agg(
            F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
    )
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
        .select(
            F.col("id").alias(id_col),
            "license",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
            (F.col("license").isNotNull() | F.col("notices").isNotNull()).alias("licensed"),
        )
    )
