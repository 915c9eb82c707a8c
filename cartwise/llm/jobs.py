"""The operators with production settings, over the tables of one folder.

Each function takes the session and a folder with ``documents``, ``pages``,
``embeddings``, ``labels`` and ``conversations`` as ``<name>.parquet``, and
returns one DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (
    byte_bpe,
    html_text,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
    vector_links,
)
from cartwise.code_path import send_package
from cartwise.llm.word_vocabulary import default_vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_vocabulary())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept.

    ``base_failed`` marks texts of under ten words or with over a fifth of
    their words in repeated passages.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = quality.judged(docs)
    too_short = F.col("q_n_words") < 10
    repetitive = 100 * F.col("q_n_repeat_words") > 20 * F.col("q_n_words")
    return found.select(
        "doc_id",
        *(F.col(f"q_{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (too_short | repetitive).alias("base_failed"),
        (~too_short & ~repetitive & (F.size("q_failed") == 0)).alias("kept"),
        F.col("q_failed").alias("failed_rules"),
    )


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return token_counts.with_token_counts(_table(spark, folder, "documents"), default_vocabulary())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.main_texts(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str, most_labelled: int = 4000) -> DataFrame:
    """Toxicity of every document, from a model that never sees the held-out fifth of the labels.

    It is trained on at most ``most_labelled`` labelled documents, those with
    the smallest hash of their id.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    model = toxicity.fit(docs.join(F.broadcast(chosen), "doc_id"))
    scores = toxicity.with_scores(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    found = repeats.without_repeats(_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + (r["stop"] - r["start"]))
    return found.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those of its label."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be sampled under the tempered source mix, and the draw."""
    found = mixing.with_chances(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "source",
        "lang",
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_chance").alias("probability"),
        F.col("mix_taken").alias("sampled"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text that they decode to."""
    path = byte_bpe.byte_vocabulary()
    found = byte_bpe.with_decoded_text(byte_bpe.with_token_ids(_table(spark, folder, "documents"), path), path)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document cover each other, and how common these links are."""
    found = token_alignment.aligned(
        _table(spark, folder, "documents"), byte_bpe.byte_vocabulary(), token_alignment.piece_vocabulary()
    )
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
