"""The operators of this subpackage over a folder of tables.

Each query takes the session and the folder and returns its whole result.
Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.encoding import read_tokenizer
from flightmart.llm.hard_negatives import mine_negatives, whole_vectors
from flightmart.llm.language_id import held_out, identify_languages, learn_languages
from flightmart.llm.line_rules import clean_lines
from flightmart.llm.near_duplicates import near_duplicates
from flightmart.llm.packing import pack_documents
from flightmart.llm.piece_transducer import encode_pieces
from flightmart.llm.quality_model import learn_quality, score_quality
from flightmart.llm.tables import keep, read_table
from flightmart.llm.token_alignment import align_documents, count_links
from flightmart.llm.token_files import add_starts, store_documents
from flightmart.llm.vector_packing import encode_examples, pack_examples
from flightmart.llm.vector_search import quantise, top_k
from flightmart.llm.web_archive import read_archive, write_archive
from flightmart.session import new_output_dir


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the line-first verdict for every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("clean_text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, learn_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are near duplicates by their word pairs, and the one of each to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=1).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(F.col("doc_id"), 5, 0)
    model = learn_quality(docs.where(~apart), read_table(spark, folder, "labels").where(~apart))
    return score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    archive = new_output_dir(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to compact files, read them back and summarise each document."""
    found = store_documents(read_table(spark, folder, "documents"), new_output_dir(spark, "token-files"),
                            read_tokenizer(tokenizer_file("byte_bpe_50k.json")), end_id=2)
    # Kept, so that the files are decoded once for the sums and the result.
    read = keep(found.select("doc_id", "shard", "n_tokens", F.crc32("ids").alias("ids_crc32")), "read-tokens")
    return add_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, as a count and checksum, and whether decoding gives the text back."""
    docs = read_table(spark, folder, "documents")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        found = encode_pieces(docs, f.read())
    return found.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.length("decoded").cast("long").alias("decoded_chars"),
                        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))


def vector_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4,096 tokens or a smaller power of two, documents cut where a sequence is full."""
    examples = encode_examples(read_table(spark, folder, "documents"), read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=2)
    return pack_examples(examples, cut=True).drop("ids")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector's label is moved on by one first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = keep(whole_vectors(read_table(spark, folder, "embeddings").withColumn("label", moved)), "whole-vectors")
    return mine_negatives(vectors.where("vec_id % 100 = 0"), vectors)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document, with corpus-wide counts."""
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = keep(align_documents(read_table(spark, folder, "documents"), tokenizer, model), "aligned-tokens")
    return count_links(aligned, tokenizer, model)
