"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go,
then exact copies, near copies and repeated passages, and what is left is
packed. ``run`` writes each stage's result to shared storage and reads it back,
so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import exact_copies, near_copies, packing, passages, quality
from careops.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to ``labels``, grades as good."""
    model = quality.learn_grades(docs, quality.ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")), top=2)
    return quality.select_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, 80 % similarity."""
    return near_copies.drop_near_copies(docs, shingle=5, percent=80)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words that occur again elsewhere."""
    found = passages.remove_repeated_passages(docs)
    return found.select(*[F.col("kept_text").alias(c) if c == "text" else F.char_length("kept_text").cast("long").alias(c) if c == "n_chars"
                          else F.col(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Padded sequences of 2,048 tokens, with the pieces of documents in each."""
    return packing.sequences(packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=1), pad_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
