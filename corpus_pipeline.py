"""Clean and pack a corpus of documents, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept and the folder of the tables, and returns
documents again; the last returns the batches they are packed into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderledger.llm import queries
from orderledger.llm.packing import count_tokens, pack
from orderledger.llm.passages import remove_repeats
from orderledger.llm.quality import fit_quality_model, score_quality
from orderledger.llm.shingles import join_similar_texts
from orderledger.llm.toxicity import fit_toxicity_model, score_toxicity
from orderledger.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    model = fit_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, docs.columns).where("score < 0.7").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score 0.3 or more for quality."""
    model = fit_quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return score_quality(docs, model, docs.columns).where("score >= 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; documents without an id all stay."""
    copies = join_similar_texts(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; one with nothing left goes."""
    cut = remove_repeats(docs, characters=True).where((F.length("kept") > 0) | (F.col("n_removed") == 0))
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The padded batch and slot of every document left."""
    return pack(materialize(count_tokens(docs, queries.tokenizer_file("byte_bpe_50k.json"), ["doc_id"]), "token-counts"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is written and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
