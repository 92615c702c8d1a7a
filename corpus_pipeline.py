"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps,
with the columns it was given; the last returns the pieces of the sequences.
``run`` writes the result of every stage as a table in the shared folder and
reads it again for the next one, so a lost executor repeats a single stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontamination import find_benchmark_passages
from bourse.llm.near_duplicates import near_duplicates
from bourse.llm.packing import pack_documents, tokenizer_file
from bourse.llm.quality import fit_quality, score_quality
from bourse.llm.repeated_lines import remove_repeated_lines
from bourse.session import stored
from bourse.sources.io import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = score_quality(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")), model, keep=("row",))
    return scored.where("kept").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without runs of lines that occur earlier; those with nothing left go."""
    cut = remove_repeated_lines(docs)
    return cut.where((F.col("cut_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_passages(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of even length."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
