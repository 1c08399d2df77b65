"""Jobs that apply the text and vector operators to the tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.llm.alignment import compare_tokenizers
from orderledger.llm.language_id import fit_language_model, identify_language
from orderledger.llm.packing import count_tokens, pack
from orderledger.llm.passages import remove_repeats
from orderledger.llm.pieces import decode_pieces, encode_pieces
from orderledger.llm.quality import fit_quality_model, score_quality
from orderledger.llm.repeated_words import remove_repeated_words
from orderledger.llm.shingles import join_similar_texts
from orderledger.llm.texts import fold
from orderledger.llm.token_file import read_token_file, write_token_file
from orderledger.llm.toxicity import fit_toxicity_model, score_toxicity
from orderledger.llm.vectors import near_duplicate_vectors, search_top_k
from orderledger.sources.storage import materialize


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    documents = read(spark, folder, "documents")
    model = fit_language_model(documents.where(fold("doc_id", 5) != 0))
    return identify_language(documents, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths; 1 from a score of 0.3."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_quality_model(documents, labels.where(fold("doc_id", 5) != 0))
    return score_quality(documents, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds; 1 from a score of 0.7."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_toxicity_model(documents, labels.where(fold("doc_id", 3) != 1))
    return score_toxicity(documents, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links and component among those of its label, from a cosine of 0.93."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))


def run_top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    return search_top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in padded batches of up to 65,536 tokens."""
    return pack(materialize(count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), ["doc_id"]), "token-counts"))


def run_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to pieces, stored, and decoded again.

    Returns the number of ids, their CRC-32 as packed 32-bit integers, the
    SHA-256 of the decoded text and whether it equals the document's.
    """
    model, documents = tokenizer_file("piece_bpe_32k.model"), read(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = encode_pieces(documents.withColumn("text_sha256", digest), model, ["doc_id", "text_sha256"])
    sized = materialize(encoded, "pieces").withColumns({"n_pieces": (F.length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})
    return decode_pieces(sized, model, ["doc_id", "n_pieces", "ids_crc32", "text_sha256"]).select(
        "doc_id", "n_pieces", "ids_crc32", digest.alias("decoded_sha256"), (digest == F.col("text_sha256")).alias("round_trip"))


def run_shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and near-duplicate component, from a Jaccard similarity of 0.8."""
    return join_similar_texts(read(spark, folder, "documents"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    return remove_repeats(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def run_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids written to a compressed token file, and their place and CRC-32 read back from it."""
    segments = write_token_file(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_file(segments).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return compare_tokenizers(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def run_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 35-word sequences that occur anywhere else."""
    return remove_repeated_words(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
