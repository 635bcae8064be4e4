"""Prepare a text corpus for training: from raw documents to token ids.

The stages run in order, each over all that the one before it kept.  What a
stage returns is written as Parquet in the cluster's shared folder and read
back for the next one, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.decontamination import drop_leaks, split_items
from fleet_health.llm.jaccard import keep_one_of_each
from fleet_health.llm.quality import drop_low_quality, train_quality
from fleet_health.llm.secrets import redact_secrets
from fleet_health.llm.sentencepiece import encode_and_decode, read_model
from fleet_health.llm.texts import in_fold
from fleet_health.sources.storage import new_output_dir
from fleet_health.sources.tables import load_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from three folds of the labels in four.

    Where there are no labels to learn from, all documents stay.
    """
    labels = load_table(spark, folder, "labels").filter(~in_fold(F.col("doc_id"), 4, 2))
    model = train_quality(docs, labels)
    return drop_low_quality(docs, model) if model.weights.any() else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word runs are alike by 0.8 or more."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaks(docs, split_items(load_table(spark, folder, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` counted anew."""
    hidden = redact_secrets(docs)
    size = F.when(F.col("text").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return hidden.withColumn("n_chars", size)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids; ``text`` becomes what the ids decode to."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_and_decode(docs, model).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = load_table(spark, folder, "documents")
    target = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
