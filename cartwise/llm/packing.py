"""Packing tokenised documents into sequences of a fixed length.

The plan is made on counts of piece lengths, of which there are at most
``capacity``, so it costs the same for any number of documents. Martello and
Toth's dominance criterion first fixes sets of lengths that some best
solution contains; best fit places what is left, longest first. Each piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.record_batches import small
from cartwise.llm.scratch import Scratch
from cartwise.llm.word_vocabulary import vocabulary

#: Lengths with how often each occurs in a sequence, and the number of such sequences.
Pattern = tuple[list[tuple[int, int]], int]


def _largest(counts: np.ndarray, limit: int) -> int:
    found = np.flatnonzero(counts[1 : limit + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _smallest(counts: np.ndarray, n: int, above: int = 0) -> list[int]:
    """The ``n`` smallest lengths over ``above``, repeats included."""
    out: list[int] = []
    for length in np.flatnonzero(counts[above + 1 :])[:n]:
        out += [int(length) + above + 1] * int(min(n - len(out), counts[length + above + 1]))
    return out


def _best_pair(counts: np.ndarray, room: int) -> int:
    """The largest sum of two lengths that is at most ``room``."""
    best, lengths = 0, np.flatnonzero(counts[: room + 1])
    for a in lengths.tolist():
        b = _largest(counts, min(a, room - a))
        if b == a and counts[a] < 2:
            b = _largest(counts, min(a - 1, room - a))
        if b:
            best = max(best, a + b)
    return best


def _dominant(counts: np.ndarray, room: int) -> list[int] | None:
    """Companions that are at least as good as any others in a sequence with ``room`` left.

    A set dominates when every other feasible set can be cut into parts that
    fit in the places of its members.
    """
    best = _largest(counts, room)
    if best in (0, room):
        return [best] if best else []
    least = _smallest(counts, 3)
    if len(least) < 2 or least[0] + least[1] > room:
        return [best]
    if len(least) == 3 and sum(least) <= room:
        return None
    if _best_pair(counts, room) <= best:
        return [best]
    counts = counts.copy()
    counts[best] -= 1
    second = _largest(counts, room - best)
    counts[best] += 1
    over = _smallest(counts, 2, above=second)
    return [best, second] if second and (len(over) < 2 or sum(over) > room) else None


def fixed_patterns(counts: np.ndarray) -> list[Pattern]:
    """Takes out of ``counts`` the sets that dominate, from the longest piece down."""
    capacity, out = len(counts) - 1, []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = _dominant(counts, capacity - length)
            counts[length] += 1
            if others is None:
                break
            members = {x: [length, *others].count(x) for x in {length, *others}}
            times = min(int(counts[x]) // n for x, n in members.items())
            for x, n in members.items():
                counts[x] -= n * times
            out.append((sorted(members.items(), reverse=True), times))
    return out


def best_fit_patterns(counts: np.ndarray) -> list[Pattern]:
    """Best fit, longest first: each piece goes into the fullest sequence that can take it."""
    capacity = len(counts) - 1
    groups: dict[int, list[Pattern]] = {capacity: []}
    filled = np.zeros(capacity + 1, dtype=bool)

    def put(room: int, pattern: Pattern) -> None:
        groups.setdefault(room, []).append(pattern)
        filled[room] = True

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fits = np.flatnonzero(filled[length:])
            room = int(fits[0]) + length if len(fits) else capacity
            content, open_now = groups[room].pop() if len(fits) else ([], left)
            filled[room] = bool(groups[room])
            each = min(room // length, left)
            used = min(open_now, left // each)
            put(room - each * length, ([*content, (length, each)], used))
            if len(fits) and open_now > used:
                put(room, (content, open_now - used))
            left -= each * used
    return [pattern for patterns in groups.values() for pattern in patterns]


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Rows ``(length, first rank, sequences, first sequence, offset)`` sorted by length and rank.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is
    the capacity.
    """
    counts = counts.copy()
    rows, sequence, seen = [], 0, np.zeros(len(counts), dtype=np.int64)
    for content, times in [*fixed_patterns(counts), *best_fit_patterns(counts)]:
        offset = 0
        for length, each in content:
            rows.append((length, seen[length], times, sequence, offset))
            seen[length] += each * times
            offset += each * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary_path: str, capacity: int) -> DataFrame:
    """One row per piece, with its task and its number among the task's pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = vocabulary(vocabulary_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in small(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for at in range(0, len(texts), 256):
                for row, ids in enumerate(words.encode(texts[at : at + 256]), at):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((row, piece, start // 4, length, zlib.crc32(part), seen[length]))
                        seen[length] += 1
            at, piece, start, length, crc, nth = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)),
                    pa.array(piece.astype(np.int32)),
                    *map(pa.array, (start, length, crc)),
                    pa.array(np.full(len(at), task, dtype=np.int64)),
                    pa.array(nth),
                ],
                ["id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long"
    )


def pack_documents(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048
) -> DataFrame:
    """Places every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and a final id 0; only those longer than a
    sequence are cut. Returns one row per piece: the id, ``piece`` from 0,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``, where the pieces of a sequence lie without gaps from 0.
    Null and empty texts are one piece of length 1; repeated rows are packed
    each; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.keep(token_pieces(docs, id_col, text_col, vocabulary_path, capacity))
    by_task = scratch.keep(pieces.groupBy("task", "length").count())
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count")).collect():  # one row per length at most
        counts[row[0]] = row[1]
    plan = packing_plan(counts)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["task", "length"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth")
    )
    # Length and rank in one number, so that one search finds the row of the plan.
    starts = (plan[:, 0] << 40) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "nth"))
            row = plan[np.searchsorted(starts, (length << 40) + nth, side="right") - 1]
            copy, sequence = np.divmod(nth - row[:, 1], np.maximum(row[:, 2], 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + copy * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    kind = ranked.schema["id"].dataType.simpleString()
    placed = ranked.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return placed.withColumnRenamed("id", id_col)
