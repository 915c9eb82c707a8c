"""Removal of long byte strings that occur more than once in a corpus.

Suffix arrays find them, but only where something can repeat. Every window of
``length`` bytes is known by the smallest hash among its 32-byte grams, its
anchor; equal windows have equal anchors. Neighbouring windows with one anchor
form a segment. Spark counts anchors and whole segments over the corpus:

* an anchor met once has nothing to remove;
* segments that are equal as a whole repeat as a whole, whatever their number;
* the distinct segments that share an anchor but differ go to shards, where a
  suffix array and its common prefixes tell which of their windows repeat.

An anchor with more distinct segments than a shard should hold is spread over
several. Their sorted windows are then cut into ranges and merged by binary
search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.record_batches import small
from cartwise.llm.scratch import Scratch
from cartwise.llm.suffix_array import common_prefixes, merge_runs, suffix_array

GRAM = 32
#: Most windows in a segment; longer runs, as in periodic text, are cut.
MOST_WINDOWS = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(values: np.ndarray, length: int, factor: int) -> np.ndarray:
    """Polynomial hash of ``length`` values from each position."""
    out, covered = None, 0
    block, span, power = values, 1, factor
    while True:
        if length & span:
            if out is None:
                out = block
            else:
                keep = min(len(out), len(block) - covered)
                out = out[: max(keep, 0)] * np.uint64(power % 2**64) + block[covered : covered + max(keep, 0)]
            covered += span
        if span * 2 > length:
            return out
        block = block[:-span] * np.uint64(power % 2**64) + block[span:]
        span, power = span * 2, power * power


def _window_digests(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    values = (data.astype(np.uint64) + np.uint64(1)) * _MIX
    return tuple(_rolling(values, length, f) for f in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one window of each segment, its anchor, and whether it holds its anchor twice.

    ``data`` is several texts joined; ``ends`` has, for each byte, the end of its text.
    """
    windows, width = len(data) - length + 1, length - GRAM + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    grams = _rolling(data.astype(np.uint64) + np.uint64(1), GRAM, 0x100000001B3)
    grams = (grams ^ (grams >> np.uint64(29))) * _MIX
    grams ^= grams >> np.uint64(32)
    least, span = grams, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    own_end = ends[:windows]
    begins = np.r_[True, (least[1:] != least[:-1]) | (own_end[1:] != own_end[:-1])]
    runs = np.flatnonzero(begins)
    sizes = np.diff(np.r_[runs, windows])
    parts = -(-sizes // MOST_WINDOWS)
    start = np.repeat(runs, parts) + MOST_WINDOWS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(np.r_[start[1:], windows], own_end[start] - length + 1)
    start, stop = start[stop > start], stop[stop > start]
    anchor = least[start]
    enters = np.cumsum(np.r_[0, grams[width - 1 :] == least])
    twice = enters[stop] > enters[np.minimum(start + 1, stop)]
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    for at in range(0, len(start), 4096):
        part = slice(at, at + 4096)
        twice[part] |= (views[start[part]] == anchor[part, None]).sum(axis=1) > 1
    return start, stop, anchor, twice


def _joined(texts: list[bytes], most_bytes: int = 1 << 20) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Neighbouring texts joined to about ``most_bytes``: the first one's number, the bytes and their lengths."""
    first, size = 0, 0
    for at, text in enumerate([*texts, None]):
        if text is None or (at > first and size + len(text) > most_bytes):
            if at > first:
                yield first, b"".join(texts[first:at]), np.array([len(t) for t in texts[first:at]])
            first, size = at, 0
        size += len(text or b"")


def _find_segments(source: DataFrame, length: int) -> DataFrame:
    """``(id, t, start, stop, anchor, content, twice)``; ``content`` is a hash of the segment's bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in small(batches):
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            for first, joined, sizes in _joined(texts):
                starts = np.cumsum(sizes) - sizes
                ends = np.repeat(starts + sizes, sizes)
                start, stop, anchor, twice = segments(np.frombuffer(joined, np.uint8), ends, length)
                if not len(start):
                    continue
                content = [digest(joined[a:b]) for a, b in zip(start.tolist(), (stop + length - 1).tolist())]
                row = np.searchsorted(starts + sizes, start, side="right")
                keys = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(keys),
                        batch.column(1).take(keys),
                        pa.array((start - starts[row]).astype(np.int32)),
                        pa.array((stop - starts[row]).astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(np.array(content, np.uint64).view(np.int64)),
                        pa.array(twice),
                    ],
                    ["id", "t", "start", "stop", "anchor", "content", "twice"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"id {kind}, t long, start int, stop int, anchor long, content long, twice boolean"
    )


def _packed(source: DataFrame) -> DataFrame:
    """Texts compressed, for a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in small(batches):
            column = pa.array([press.compress(t or b"") for t in batch.column("text").to_pylist()], pa.binary())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", column)

    return source.mapInArrow(run, source.schema)


def _with_texts(per_text: DataFrame, source: DataFrame, how: str) -> DataFrame:
    """Joins what ``per_text(of_id, of_t, ...)`` says about a text to the text itself."""
    texts = _packed(source)
    same = texts["id"].eqNullSafe(per_text["of_id"]) & (texts["t"] == per_text["of_t"])
    return texts.join(per_text, same, how).drop("of_id", "of_t")


def _contents(parts: DataFrame, length: int) -> DataFrame:
    """The bytes of each listed segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in small(batches):
            rows = []
            for packed, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = press.decompress(packed)
                rows += [(w["anchor"], w["content"], w["shards"], text[w["start"] : w["stop"] + length - 1]) for w in wanted]
            columns = list(zip(*rows)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "content", "shards", "bytes"]
            )

    return parts.select("text", "wanted").mapInArrow(run, "anchor long, content long, shards int, bytes binary")


def repeated_in_shard(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a shard: position in the joined bytes, whether another is equal, and whether it leads its equals."""
    sizes = np.array([len(c) for c in contents])
    data = np.frombuffer(b"".join(contents), np.uint8)
    stops = np.cumsum(sizes)
    order, group = suffix_array(data, length)
    shared = common_prefixes(data, order, group, length)
    inside = np.flatnonzero(order + length <= np.repeat(stops, sizes)[order])
    # between two windows also lie positions whose bytes run into the next segment
    equal = np.minimum.reduceat(shared[: inside[-1] + 1], np.r_[0, inside[:-1] + 1]) >= length
    order = order[inside]
    return order, equal | np.r_[equal[1:], False], ~equal


_FOUND = "anchor long, content long, spans array<struct<start:int,stop:int>>, range int, run binary"


def _spans(offsets: np.ndarray) -> list[dict]:
    offsets = np.sort(offsets)
    cuts = np.flatnonzero(np.diff(offsets) > 1) + 1
    return [{"start": int(p[0]), "stop": int(p[-1]) + 1} for p in np.split(offsets, cuts) if len(p)]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def _search_shards(contents: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Repeated windows of each distinct segment, and sorted runs of windows where an anchor has several shards."""

    def search(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[3] for r in rows]
        order, repeated, leads = repeated_in_shard(texts, length)
        starts = np.cumsum([0, *map(len, texts)])
        row = np.searchsorted(starts, order, side="right") - 1
        out = []
        by_row = np.argsort(row[repeated], kind="stable")
        hit_rows, hits = row[repeated][by_row], order[repeated][by_row]
        for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(hit_rows)) + 1) if len(hits) else []:
            r = hit_rows[part[0]]
            out.append((rows[r][0], rows[r][1], _spans(hits[part] - starts[r]), None, None))
        shards = np.array([r[2] for r in rows])
        if (shards > 1).any():
            first, second = _window_digests(np.frombuffer(b"".join(texts), np.uint8), length)
            content = np.array([r[1] for r in rows], np.int64).view(np.uint64)
            anchors = np.array([r[0] for r in rows], np.int64)
            for anchor in np.unique(anchors[shards > 1]):
                own = order[leads & (anchors[row] == anchor)]
                of = np.searchsorted(starts, own, side="right") - 1
                run = np.stack([first[own], second[own], content[of], (own - starts[of]).astype(np.uint64)], axis=1)
                run = run[np.argsort(run[:, 0])]
                ranges = int(shards[anchors == anchor][0])
                bounds = np.array([(2**64 * k) // ranges for k in range(1, ranges)], dtype=np.uint64)
                for k, part in enumerate(np.split(run, np.searchsorted(run[:, 0], bounds))):
                    out.append((int(anchor), None, None, k, part.tobytes()))
        columns = list(zip(*out)) or [(), (), (), (), ()]
        kinds = (pa.int64(), pa.int64(), _SPANS, pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "content", "spans", "range", "run"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "shards", "bytes", "shard"))):
                if last and row[:2] == last[:2]:
                    continue  # a repeated row of the table
                if last and size > shard_bytes and (row[0], row[4]) != (last[0], last[4]):
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
                last = row
        if held:
            yield search(held)

    shard = F.pmod(F.xxhash64("content"), F.col("shards")).cast("int")
    return (
        contents.withColumn("shard", shard)
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard", "content")
        .mapInArrow(run, _FOUND)
    )


def _merge_shards(runs: DataFrame) -> DataFrame:
    """Windows of split anchors that are equal across shards."""

    def merge(anchor: int, parts: list[bytes]) -> pa.RecordBatch:
        rows = merge_runs([np.frombuffer(p, np.uint64).reshape(-1, 4) for p in parts])
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))] if (np.diff(rows[:, 0]) == 0).any() else rows
        equal = np.r_[False, (rows[1:, 0] == rows[:-1, 0]) & (rows[1:, 1] == rows[:-1, 1])]
        rows = rows[equal | np.r_[equal[1:], False]]
        rows = rows[np.argsort(rows[:, 2], kind="stable")]
        parts = np.split(rows, np.flatnonzero(np.diff(rows[:, 2])) + 1) if len(rows) else []
        return pa.RecordBatch.from_arrays(
            [
                pa.array([anchor] * len(parts), pa.int64()),
                pa.array([int(p[0, 2].astype(np.int64)) for p in parts], pa.int64()),
                pa.array([_spans(p[:, 3].astype(np.int64)) for p in parts], _SPANS),
            ],
            ["anchor", "content", "spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts = None, []
        for batch in batches:
            for anchor, k, part in zip(*(c.to_pylist() for c in batch.columns)):
                if key not in (None, (anchor, k)):
                    yield merge(key[0], parts)
                    parts = []
                key = (anchor, k)
                parts.append(part)
        if parts:
            yield merge(key[0], parts)

    return (
        runs.select("anchor", "range", "run")
        .repartition("anchor", "range")
        .sortWithinPartitions("anchor", "range")
        .mapInArrow(run, "anchor long, content long, spans array<struct<start:int,stop:int>>")
    )


def repeated_windows(source: DataFrame, scratch: Scratch, length: int, shard_bytes: int) -> DataFrame:
    """``(of_id, of_t, spans)``: the window starts of each text that also begin an equal window elsewhere."""
    found = scratch.keep(_find_segments(source, length))
    anchors = (
        found.groupBy("anchor")
        .agg(
            F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("twice").alias("twice")
        )
        .where("n > 1 or twice")
        .select("anchor", F.expr("low <> high or n = 1 or twice").alias("mixed"))
    )
    repeated = scratch.keep(found.join(anchors, "anchor").drop("twice"))
    scratch.drop(found)
    whole = repeated.where("not mixed").select("id", "t", "start", "stop")

    distinct = scratch.keep(
        repeated.where("mixed")
        .groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "t", "start", "stop")).alias("at"))
    )
    per_shard = max(shard_bytes // (2 * length), 2)
    crowded = distinct.groupBy("anchor").count().where(F.col("count") > per_shard).select(
        "anchor", F.ceil(F.col("count") / per_shard).cast("int").alias("shards")
    )
    wanted = (
        distinct.join(crowded, "anchor", "left")
        .select("at.*", "anchor", "content", F.coalesce("shards", F.lit(1)).alias("shards"))
        .groupBy(F.col("id").alias("of_id"), F.col("t").alias("of_t"))
        .agg(F.collect_list(F.struct("anchor", "content", "shards", "start", "stop")).alias("wanted"))
    )
    searched = scratch.keep(
        _search_shards(_contents(_with_texts(wanted, source, "inner"), length), length, shard_bytes)
    )
    inside = searched.where("run is null").select("anchor", "content", "spans")
    across = _merge_shards(searched.where("run is not null"))
    whole_too = distinct.where("n > 1").select(
        "anchor", "content", F.array(F.struct(F.lit(0).alias("start"), (F.col("at.stop") - F.col("at.start")).alias("stop"))).alias("spans")
    )
    spans = inside.unionByName(across).unionByName(whole_too).select("anchor", "content", F.explode("spans").alias("s"))
    mixed = (
        repeated.where("mixed")
        .join(spans, ["anchor", "content"])
        .select("id", "t", (F.col("start") + F.col("s.start")).alias("start"), (F.col("start") + F.col("s.stop")).alias("stop"))
    )
    return (
        whole.unionByName(mixed)
        .groupBy(F.col("id").alias("of_id"), F.col("t").alias("of_t"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )


def covered_spans(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the windows that start in ``spans``."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"] + length - 1) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def without_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    shard_bytes: int = 1 << 20,
    carried: Sequence[str] = (),
) -> DataFrame:
    """``(id, kept, kept_text, n_bytes, removed)`` and the columns ``carried`` for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without each byte covered by a string
    of ``length`` bytes that also starts anywhere else in the table, the same
    text included; ``removed`` lists the maximal byte ranges taken out. Null
    and empty texts keep nothing and lose nothing. Repeated rows repeat each
    other. ``shard_bytes`` bounds what one suffix array is built over.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("t"), text.cast("binary").alias("text"))
    marks = repeated_windows(source, scratch, length, shard_bytes)
    names = [f"carried_{n}" for n in range(len(carried))]
    source = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("t"), text.cast("binary").alias("text"),
        *(F.col(f"`{c}`").alias(n) for c, n in zip(carried, names)),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in small(batches):
            kept, sizes, removed = [], [], []
            for packed, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = press.decompress(packed)
                cuts = covered_spans(spans or [], length)
                at = [0, *(x for cut in cuts for x in cut), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(at[::2], at[1::2])))
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in cuts])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(kept, pa.binary()),
                    pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, _SPANS),
                    *batch.columns[3:],
                ],
                ["id", "kept", "kept_text", "n_bytes", "removed", *names],
            )

    joined = _with_texts(marks, source, "left").select("id", "text", "spans", *names)
    made = T.StructType.fromDDL("kept binary, kept_text string, n_bytes long, removed array<struct<start:int,stop:int>>")
    schema = T.StructType([joined.schema["id"], *made.fields, *(joined.schema[n] for n in names)])
    return joined.mapInArrow(run, schema).withColumnsRenamed({"id": id_col} | dict(zip(names, carried)))
