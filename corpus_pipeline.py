"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import documents, identified, without, written
from delayline.llm.decontaminate import contaminated
from delayline.llm.exact_dedup import exact_duplicates
from delayline.llm.near_dedup import near_duplicates
from delayline.llm.packing import pack, piece_digests
from delayline.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, as learned from every label."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs, labels, held_out=F.lit(False), column="_toxicity")
    return scored.filter(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with the same text."""
    docs = identified(docs)
    return without(docs, exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    docs = identified(docs)
    return without(docs, near_duplicates(docs).filter(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    docs = identified(docs)
    return without(docs, contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2048 tokens."""
    return piece_digests(pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder, each written before the next begins."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
