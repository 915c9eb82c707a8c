"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents its predecessor kept and the
folder of the tables. All but the last return documents with the columns they
came with. ``run`` writes each stage's result and reads it back, so that a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import mixing, packing, quality, repeats, simhash
from cartwise.llm.scratch import Scratch
from cartwise.llm.word_vocabulary import default_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes repeated strings out of the texts; a character cut in half goes as well."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = repeats.without_repeats(docs, carried=others)
    text = F.col("kept_text")
    return found.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.sampled(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every kept document in the training sequences."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder))
    return docs
