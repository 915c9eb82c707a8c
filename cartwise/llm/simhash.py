"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits are found by
meeting in the middle. Every distinct fingerprint emits all variants within
half the radius (rounded down), and fingerprints that share a variant are
compared. For an odd radius one differing bit is left over: the bits are cut
into four blocks, each variant masks one block, which takes in the first
differing block, and flips bits behind it only. At radius 3 that makes 100
variants of 48 bits instead of the 2,081 of a full ball of radius 2, and
misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.record_batches import small
from cartwise.llm.scratch import Scratch

BITS = 64
BLOCKS = 4
_FULL = (1 << BITS) - 1


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text; 0 where it has no word.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    A bit is set where more than half of the shingle hashes (XXH64, seed 42)
    have it. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            prints = [fingerprint(t or b"", shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            column = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp long")


def variant_masks(max_bits: int) -> list[tuple[int, int]]:
    """``(kept bits, flipped bits)`` of every variant a fingerprint emits."""
    half = max_bits // 2
    width = BITS // BLOCKS
    if max_bits % 2 == 0:
        blocks = [(_FULL, range(BITS))]
    else:
        blocks = [
            (_FULL ^ (((1 << width) - 1) << (width * j)), range(width * (j + 1), BITS)) for j in range(BLOCKS)
        ]
    return [
        (kept, sum(1 << bit for bit in flips))
        for kept, free in blocks
        for n in range(half + 1)
        for flips in combinations(free, n)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _spanning(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``max_bits``, one per fingerprint at most."""
    rest = fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                yield found, np.full(len(found), at)
                front.extend(found)
                rest = rest[~near]


def _close_pairs(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each run of equal ``keys``.

    Short runs compare every pair; long ones grow one link per fingerprint.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    for size in range(2, 9):
        first = starts[sizes == size]
        for i, j in combinations(range(size), 2):
            a, b = fps[first + i], fps[first + j]
            near = np.bitwise_count(a ^ b) <= max_bits
            left.append(a[near])
            right.append(b[near])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        for a, b in _spanning(np.unique(fps[start : start + size]), max_bits):
            left.append(a)
            right.append(b)
    empty = np.empty(0, dtype=np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def links_within(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints at most ``max_bits`` apart.

    The variants are sorted by key and read as a stream, so a task holds one
    key's fingerprints and one batch. A key fixes all but one block and the
    flipped bits, which bounds what can share it.
    """
    masks = F.array(
        *(F.struct(F.lit(_signed(k)).alias("kept"), F.lit(_signed(f)).alias("flip")) for k, f in variant_masks(max_bits))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)

        def links(keys, fps):
            a, b = _close_pairs(keys, fps, max_bits)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy(zero_copy_only=False)])
            fps = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            held_keys, held = keys[cut:], fps[cut:]
            if cut:
                yield links(keys[:cut], fps[:cut])
        if len(held):
            yield links(held_keys, held)

    variants = fingerprints.select("fp").distinct().select("fp", F.explode(masks).alias("m"))
    return (
        variants.select(F.col("fp").bitwiseAND(F.col("m.kept")).bitwiseXOR(F.col("m.flip")).alias("key"), "fp")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable by links. Equal
    fingerprints are merged first, so a large group of copies costs one
    fingerprint. Null and empty texts have fingerprint zero and link like any
    other; repeated rows come back repeated; an empty table gives an empty
    result. Only the two named columns are read.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    found = connected_components(links_within(prints, max_bits), scratch)
    members = distinct.join(found, distinct.fp == found.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    members = scratch.keep(members)
    lowest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = members.join(lowest, "root").select(F.col("fp").alias("of_fp"), "component_id")
    return prints.join(of_print, prints.fp == of_print.of_fp).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, all columns kept: one with the group's smallest id.

    Of repeated rows one stays. A row without an id is a document like any
    other; it stays only where no row of its group has an id.
    """
    scratch = Scratch(docs.sparkSession, "simhash-rows")
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    numbered = scratch.keep(docs.withColumn("_key", key))
    found = near_duplicates(numbered, "_key", text_col, **settings)
    kept = found.where(F.col("_key.row") == F.col("component_id.row")).select(F.col("_key.row").alias("_kept_row"))
    return numbered.join(kept, F.col("_key.row") == F.col("_kept_row"), "left_semi").drop("_key")
