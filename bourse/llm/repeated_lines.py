"""Removal of runs of lines that occur earlier, by winnowing over line hashes.

A run is a number of consecutive lines with at least ``MIN_WORDS`` words together.
White space around a line and blank lines do not count.  Three steps find every
run that occurs earlier, in the same document or in one with a smaller id:

1. Winnowing.  From each line on, the least hash of the short line sequences in
   the next ``MIN_WORDS`` words is a fingerprint.  Equal runs choose equal ones.
2. Fingerprints that occur once are put aside, with all lines around them.
3. Around the others, matches are extended in both directions: from each line
   forward and from each line backward, the shortest run is compared with the
   first place where it occurs.  Overlapping later runs are then joined.

All of this is joins, aggregates and windows within one document, without Python.
A fingerprint or run that many documents share is compared with its first place
only, so no pairs arise among its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import stored

MIN_WORDS = 50
DOC = ["id", "digest"]


def _hash_of_lines(window: Window) -> Column:
    """Hash of the filled lines in a frame, in order."""
    return F.xxhash64(F.collect_list("hash").over(window))


def line_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """For each filled line, the shortest runs that start and that end with it.

    ``ahead`` and ``behind`` hold the hash of the run and its first and last line,
    or NULL where the document has too few words; ``mark_ahead`` and
    ``mark_behind`` are fingerprints inside these runs.
    """
    half = min_words // 2
    doc = Window.partitionBy(*DOC)
    by_start, by_end = doc.orderBy("start"), doc.orderBy("end")
    ahead, behind = by_start.rangeBetween(0, min_words - 1), by_end.rangeBetween(1 - min_words, 0)
    run = lambda frame, side: F.when(
        F.sum("words").over(frame) >= min_words,
        F.struct(
            F.xxhash64(F.lit(side), _hash_of_lines(frame)).alias("hash"),
            F.min("line").over(frame).alias("first"),
            F.max("line").over(frame).alias("last"),
        ),
    )
    lines = texts.select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "content")).select(
        *DOC, "line", F.btrim("content", F.lit(" \t\r\f\v")).alias("content")
    )
    lines = lines.select(
        *DOC, "line", F.regexp_count("content", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64("content").alias("hash"),
    )
    # Rows that agree in id and text give equal lines, and each line counts once.
    lines = lines.where("words > 0").repartition(*DOC).distinct()
    # Places of the first and the last word of each line in its document.
    lines = lines.withColumn("end", F.sum("words").over(doc.orderBy("line"))).withColumn("start", F.col("end") - F.col("words"))
    lines = lines.withColumn("short", _hash_of_lines(by_start.rangeBetween(0, half - 1))).withColumn("ahead", run(ahead, 1))
    mark = F.min(F.struct("short", "line")).over(by_start.rangeBetween(0, min_words - half))
    lines = lines.withColumn("mark_ahead", F.when(F.col("ahead").isNotNull(), mark))
    return lines.select(
        *DOC, "line", "ahead", "mark_ahead", run(behind, 2).alias("behind"), F.first("mark_ahead").over(behind).alias("mark_behind")
    ).where("ahead is not null or behind is not null")


def later_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """The joined runs of each document that occur earlier: ``cuts``, an array of first and last lines."""
    lines = stored(line_runs(texts, min_words), "runs")
    spot = F.struct(*DOC, "mark_ahead.line")
    marks = lines.where("mark_ahead is not null").groupBy(F.col("mark_ahead.short").alias("mark"))
    shared = marks.agg(F.min(spot).alias("one"), F.max(spot).alias("two")).where("one < two").select("mark")
    side = lambda run: F.struct(F.col(run).alias("run"), F.col(f"mark_{run}.short").alias("mark"))
    runs = (
        lines.select(*DOC, F.explode(F.array(side("ahead"), side("behind"))).alias("at"))
        .select(*DOC, "at.run.*", "at.mark")
        .where("hash is not null")
        .join(shared, "mark", "left_semi")
        .drop("mark")
    )
    runs = stored(runs, "candidates")
    place = F.struct(*DOC, "first", "last")
    origin = runs.groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    # The first place stays whole, also where a document repeats itself at once.
    at_home = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("digest") == F.col("origin.digest"))
    is_later = (place > F.col("origin")) & (~at_home | (F.col("first") > F.col("origin.last")))
    later = runs.join(origin.select("hash", "origin"), "hash").where(is_later).select(*DOC, "first", "last")
    # Runs that overlap or touch become one.
    order = Window.partitionBy(*DOC).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = later.withColumn("opens", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    joined = opens.withColumn("part", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = joined.groupBy(*DOC, "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))


def _without(text: Column, cuts: Column) -> Column:
    """The text without the lines of the cuts, which are in order and apart."""
    lines = F.split(text, "\n")
    bounds = F.concat(
        F.array(F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))),
        cuts,
        F.array(F.struct(F.size(lines).alias("first"), F.size(lines).alias("last"))),
    )
    between = F.zip_with(
        F.slice(bounds, 1, F.size(bounds) - 1),
        F.slice(bounds, 2, F.size(bounds) - 1),
        lambda a, b: F.slice(lines, a["last"] + 2, b["first"] - a["last"] - 1),
    )
    return F.array_join(F.flatten(between), "\n")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete every run of lines, of at least ``min_words`` words, that occurs earlier.

    Returns the rows of ``docs`` with the remaining text and ``cut_lines``, the number
    of deleted lines; a column of that name is replaced.  The first place of a run
    is the one with the smallest id, and there the first line; it stays.  Places in
    one document count like those in several, so a text that repeats itself keeps
    one copy.  Lines are compared whole.  A missing or empty text stays as it is.
    Rows that agree in id and text are one document and keep the same lines; if
    only their ids agree, they are different documents.  A missing id comes first.
    """
    digest = F.xxhash64(F.col(text_col)).alias("digest")
    texts = docs.select(F.col(id_col).alias("id"), digest, F.col(text_col).alias("text"))
    cuts = later_runs(texts.where("text is not null"), min_words)
    cuts = cuts.select(F.col("id").alias("cut_id"), F.col("digest").alias("cut_digest"), "cuts")
    rows = docs.select(F.col(id_col).alias("id"), digest, F.struct(*docs.columns).alias("row"))
    joined = rows.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("digest") == F.col("cut_digest")), "left")
    text = F.col("row")[text_col]
    count = F.aggregate("cuts", F.lit(0), lambda n, cut: n + cut["last"] - cut["first"] + 1)
    return joined.select(
        *[
            (F.when(F.col("cuts").isNull(), text).otherwise(_without(text, F.col("cuts"))) if c == text_col else F.col("row")[c]).alias(c)
            for c in docs.columns
            if c != "cut_lines"
        ],
        F.coalesce(count, F.lit(0)).cast("long").alias("cut_lines"),
    )
