"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a Parquet table,
and returns the documents it keeps; the last returns their place in sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from geoscreen.llm.common import checkpoint_root, read_table
from geoscreen.llm.exact_copies import drop_copies
from geoscreen.llm.near_copies import drop_near_copies
from geoscreen.llm.packing import pack
from geoscreen.llm.source_mixing import mixed
from geoscreen.llm.tokens import Tokens
from geoscreen.llm.toxic_spans import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model learnt from the labels in ``folder`` doesn't find toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_copies(docs)


def with_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, so that sources weigh more alike."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 1024 ids."""
    return pack(docs, Tokens(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mixing", with_target_weights),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each result stored before the next stage reads it."""
    docs, store = read_table(spark, folder, "documents"), f"{checkpoint_root(spark)}/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
