"""A training corpus from raw documents: the stages in order, each over all that the one before kept.

Every stage takes the session, the documents so far and the folder of source
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.encoding import read_tokenizer
from flightmart.llm.language_id import UNKNOWN, fits_language, identify_languages, learn_languages, learn_limits
from flightmart.llm.line_rules import clean_lines
from flightmart.llm.near_duplicates import near_duplicates
from flightmart.llm.packing import pack_documents
from flightmart.llm.queries import tokenizer_file
from flightmart.llm.tables import keep, read_table

#: Probability below which a document's language counts as undecided.
MIN_LANGUAGE_SCORE = 0.5


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; documents without a recognisable one go, as do those unlike all labelled ones."""
    labelled = read_table(spark, sf_dir, "documents")
    found = identify_languages(docs, learn_languages(labelled), carry=("source",))
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE) & fits_language(learn_limits(labelled)))
            .select("doc_id", "text", F.col("lang_pred").alias("lang"), "source", F.length("text").cast("long").alias("n_chars")))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines; documents that are too short, repetitive or mostly failing go."""
    return (clean_lines(docs, carry=("lang", "source")).where("kept")
            .select("doc_id", F.col("clean_text").alias("text"), "lang", "source",
                    F.length("clean_text").cast("long").alias("n_chars")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Every row gets a number of its own first, so missing and repeated ids are no
    matter: of repeated rows one stays, and different texts under one id all do.
    """
    rows = keep(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    kept = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc_id", "text", "lang", "source", "n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    return pack_documents(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=1)


STAGES = [("language", identify), ("quality", clean), ("near duplicates", deduplicate), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
