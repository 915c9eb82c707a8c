"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers read the same bytes, so the running ends of their tokens can
be compared. Dictionaries from end to position are intersected by their keys;
the common ends, in order, cut both lists of ids into groups that cover the
same bytes. Within a group a token is linked with every token of the other
side that it shares a byte with.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.byte_bpe import byte_tokens, token_bytes
from cartwise.code_path import send_package
from cartwise.llm.record_batches import small
from cartwise.llm.scratch import Scratch

#: Pairs of ids whose counts every worker gets: the most frequent ones, about 2 MB.
FREQUENT = 100_000


def piece_vocabulary() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceVocabulary:
    """A vocabulary of text pieces, where U+2581 stands for a space and unknown characters are spelt in bytes."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        self.token_bytes = [
            bytes([int(self._model.id_to_piece(i)[3:-1], 16)])
            if self._model.is_byte(i)
            else self._model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]


    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, read with a space before it."""
        return np.array(self._model.encode(text), dtype="<i4")


@cache
def piece_tokens(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def common_groups(ends_a: np.ndarray, ends_b: np.ndarray, stretch: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each common end, in the order of the text.

    The dictionaries cover one stretch of bytes at a time, so a long text takes no more memory than a short one.
    """
    if not len(ends_a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.arange(0, ends_a[-1] + stretch, stretch)
    at_a, at_b = (np.searchsorted(ends, bounds, side="right").tolist() for ends in (ends_a, ends_b))
    stops_a, stops_b = [], []
    for from_a, to_a, from_b, to_b in zip(at_a, at_a[1:], at_b, at_b[1:]):
        index_a = dict(zip(ends_a[from_a:to_a].tolist(), range(from_a + 1, to_a + 1)))
        index_b = dict(zip(ends_b[from_b:to_b].tolist(), range(from_b + 1, to_b + 1)))
        # ends grow along the text and a dictionary keeps their order, so the common keys come sorted
        common = list(filter(index_b.__contains__, index_a))
        stops_a += map(index_a.__getitem__, common)
        stops_b += map(index_b.__getitem__, common)
    return np.array(stops_a), np.array(stops_b)


def links_of_groups(
    ends_a: np.ndarray, ends_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of all tokens that share a byte, expanded group by group.

    Where one side of a group has a single token, that is linked with all of
    the other side. In the remaining groups each token is linked from the
    first to the last token that it reaches.
    """
    n_a, n_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
    first_a, first_b = stops_a - n_a, stops_b - n_b
    simple = (n_a == 1) | (n_b == 1)
    n = np.where(simple, n_a * n_b, 0)
    group = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    a, b = [first_a[group] + np.where(n_b[group] == 1, step, 0)], [first_b[group] + np.where(n_b[group] == 1, 0, step)]
    tangled = np.flatnonzero(~simple)
    own = np.repeat(first_a[tangled], n_a[tangled]) + _steps(n_a[tangled])
    if len(own):
        starts = np.r_[0, ends_a][own]
        first, last = np.searchsorted(ends_b, starts, side="right"), np.searchsorted(ends_b, ends_a[own])
        reach = last - first + 1
        a.append(np.repeat(own, reach))
        b.append(np.repeat(first, reach) + _steps(reach))
    return np.concatenate(a), np.concatenate(b)


class GroupText:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, n_a: int, n_b: int):
        # every id with the mark behind it: inside its group, and at the end of its side
        self._marked = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for i in range(n) for mark in marks]
        self._n_a = n_a

    def write(self, ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> list[str]:
        """The marked ids of all groups, in order; the last mark of a text is one too many."""
        stops = np.array([stops_a, stops_b])
        sizes = np.diff(stops, prepend=0)
        marked = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
        for side, ids in enumerate((2 * ids_a.astype(np.int64), 2 * (ids_b.astype(np.int64) + self._n_a))):
            ids[stops[side] - 1] += 1
            # the other side's tokens before this one: for b those of its own group too
            before = stops[1 - side] - (sizes[1] if side == 0 else 0)
            marked[np.arange(len(ids)) + np.repeat(before, sizes[side])] = ids
        return list(map(self._marked.__getitem__, marked.tolist()))


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, … for each of the sizes, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def aligned(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, links)`` for every row of ``docs``.

    Each text is read with a space before it, by the byte-level vocabulary (a)
    and the piece vocabulary (b), special strings as plain text. ``groups``
    holds the ids that cover the same bytes as ``a1,a2|b1;a3|b2,b3``, and
    ``links`` how often each pair of ids is linked in the text. Null and empty
    texts, and texts that the piece vocabulary would alter, have no tokens.
    Repeated rows are aligned each; other columns are left out.
    """
    send_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = byte_tokens(byte_path), piece_tokens(piece_path)
        sizes = [np.array(list(map(len, table))) for table in (token_bytes(byte_path), side_b.token_bytes)]
        as_text = GroupText(*map(len, sizes))
        for batch in small(batches, 1 << 20):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            encoded = side_a.encode([" " + t for t in texts], special_as_text=True)
            # all texts of the batch are aligned as one; each ends on both sides at once
            ids, n = ([], []), ([], [])
            for text, raw in zip(texts, encoded):
                found = np.frombuffer(raw, dtype="<i4"), side_b.encode(text)
                if b"".join(map(side_b.token_bytes.__getitem__, found[1].tolist())) != (" " + text).encode():
                    found = found[0][:0], found[1][:0]
                for side in (0, 1):
                    ids[side].append(found[side])
                    n[side].append(len(found[side]))
            ids_a, ids_b = (np.concatenate([np.empty(0, "<i4"), *side]) for side in ids)
            n_a, n_b = (np.array(side, dtype=np.int64) for side in n)
            ends_a, ends_b = sizes[0][ids_a].cumsum(), sizes[1][ids_b].cumsum()
            stops_a, stops_b = common_groups(ends_a, ends_b)
            a, b = links_of_groups(ends_a, ends_b, stops_a, stops_b)
            document = np.repeat(np.arange(len(texts)), n_a)
            pairs, times = np.unique((document[a] * len(sizes[0]) + ids_a[a]) * len(sizes[1]) + ids_b[b], return_counts=True)
            (pairs, pair_b), times = np.divmod(pairs, len(sizes[1])), times.astype(np.int64)
            linked, pair_a = np.divmod(pairs, len(sizes[0]))
            marked, ends = as_text.write(ids_a, ids_b, stops_a, stops_b), np.cumsum(n_a + n_b).tolist()
            links = pa.StructArray.from_arrays(
                [pa.array(pair_a, pa.int32()), pa.array(pair_b, pa.int32()), pa.array(times)], ["a", "b", "n"]
            )
            per_text = [np.bincount(x, minlength=len(texts)) for x in (document[stops_a - 1], document[a])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *(pa.array(x, pa.int64()) for x in (n_a, n_b, *per_text)),
                    pa.array(["".join(marked[i:j])[:-1] for i, j in zip([0, *ends], ends)], pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(linked, np.arange(len(texts) + 1)), pa.int32()), links),
                ],
                ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"],
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run,
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "links array<struct<a: int, b: int, n: bigint>>",
    ).withColumnRenamed("id", id_col)


def with_link_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in the place of their ``links``.

    The count of a pair of ids is the number of links that hold it in all
    rows. ``count_sum`` adds up the counts of a row's links; ``n_best`` tells
    how many of them hold the pair that is most frequent for its b id, ties
    included. Both are 0 for rows without links.

    The most frequent pairs, a fixed number of them, are looked up where the
    links lie, so only links of rare pairs are shuffled and no pair makes a
    task long.
    """
    scratch = Scratch(rows.sparkSession, "token-alignment")
    rows = scratch.keep(rows.withColumn("__row", F.monotonically_increasing_id()))
    links = rows.select("__row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = F.col("total") == F.max("total").over(Window.partitionBy("b"))
    counts = scratch.keep(counts.select("a", "b", "total", best.alias("best")))
    frequent = F.broadcast(counts.orderBy(F.desc("total"), "a", "b").limit(FREQUENT))
    found = links.join(frequent, ["a", "b"]).unionByName(links.join(frequent, ["a", "b"], "left_anti").join(counts, ["a", "b"]))
    sums = found.groupBy("__row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")
    )
    kept = [c for c in rows.columns if c not in ("__row", "links", "n_best", "count_sum")]
    return rows.drop("links", "n_best", "count_sum").join(sums, "__row", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum"))
    )
