"""Jobs over the corpus tables: each applies one operator to its whole table.

Every job takes ``(spark, root)``, where ``root`` is a folder holding
``documents.parquet``, ``pages.parquet``, ``labels.parquet``, ``benchmark.parquet``
and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import quality_network
from bourse.llm.decontamination import find_benchmark_passages
from bourse.llm.language import fit_network, identify_languages, labelled_pieces
from bourse.llm.licenses import scan_licenses
from bourse.llm.main_text import extract_main_text
from bourse.llm.near_duplicates import near_duplicates
from bourse.llm.packing import pack_documents, tokenizer_file
from bourse.llm.pseudonyms import pseudonymise
from bourse.llm.quality import fit_quality, score_quality
from bourse.llm.repeated_lines import remove_repeated_lines
from bourse.llm.secrets import find_secrets
from bourse.llm.vector_codes import compress_vectors
from bourse.sources.io import read_table

# Documents are dealt into this many folds by a checksum of their id; the
# languages are learned from all folds but the held-out one.
FOLDS = 4
HELD_OUT = 2
# Quality labels are learned from all of these folds but the first.
QUALITY_FOLDS = 5
# Documents with at least this probability of good quality are predicted to be good.
GOOD = 0.3
# A deployment passes its own secret key.
DEFAULT_KEY = "pseudonyms of the sample corpus"


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they share."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(), with_ids=False)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_table(spark, root, "pages"), keep=("url",))
    return pages.select("page_id", "url", "text", "n_chars", "n_blocks")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document kept of each."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT
    pieces, langs = labelled_pieces(docs.where(~held_out))
    found = identify_languages(docs, fit_network(pieces, langs))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, as counts and spans."""
    return find_secrets(read_table(spark, root, "documents"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(read_table(spark, root, "documents"), DEFAULT_KEY)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability of good quality of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    network = quality_network.fit_network(*quality_network.labelled_chunks(docs, labels))
    scored = quality_network.score_texts(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, how far it is from the vector, and the codebooks' digest."""
    return compress_vectors(read_table(spark, root, "embeddings"))
