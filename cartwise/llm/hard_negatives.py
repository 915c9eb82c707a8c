"""Hard negatives for contrastive training, found through an inverted multi-index.

The rows are dealt out to shards. Within a shard each half of the vectors has
a code book of its own, and a pair of codes is a cell. A cell's rows can score
no more against an anchor than the sum of what its two halves can reach: the
half's product with the code, plus the anchor's length times the code's
radius. A heap yields the cells by that bound, highest first, and the search
ends when no further cell can change any of the wanted score windows. So the
result is exact whatever the code books look like.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.scratch import Scratch
from cartwise.llm.vector_links import _matrix, _squared, k_means

#: Rows that are scored together once their cells have been taken from the heap.
AT_ONCE = 2048
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


class MultiIndex:
    """The rows of one shard in cells of two half-space codes."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, codes: int = 16):
        middle = (vectors.shape[1] + 1) // 2
        self._halves = [slice(0, middle), slice(middle, None)]
        own, self._books, self._radii = [], [], []
        for half in self._halves:
            part = vectors[:, half]
            book = k_means(part[:: max(len(part) // 2000, 1)], codes)
            code = np.concatenate([_squared(part[at : at + 4096], book).argmin(axis=1) for at in range(0, len(part), 4096)])
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.sqrt(((part - book[code]) ** 2).sum(axis=1)))
            own.append(code)
            self._books.append(book)
            self._radii.append(radius)
        cell = own[0] * len(self._books[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids, self.rows, self.labels = vectors[order], ids[order], rows[order], labels[order]
        self._starts = np.searchsorted(cell[order], np.arange(len(self._books[0]) * len(self._books[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """``(highest possible score, first row, end)`` of the filled cells, highest bound first."""
        bounds = []
        for half, book, radius in zip(self._halves, self._books, self._radii):
            length = np.sqrt((anchor[half] ** 2).sum())
            # no member has a code without a radius
            bounds.append(np.where(radius >= 0, book @ anchor[half] + length * np.maximum(radius, 0), -np.inf))
        orders = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, orders))
        names = [o.tolist() for o in orders]
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))
            cell = names[0][i] * len(second) + names[1][j]
            if self._starts[cell] < self._starts[cell + 1]:
                yield -bound, self._starts[cell], self._starts[cell + 1]

    def search(
        self, anchor: np.ndarray, row: int, label: object, same_label: bool, windows: list[tuple[int, int]], k: int
    ) -> list[np.ndarray]:
        """For each window of scores the first ``k`` other rows in it: an array of score, id and row.

        Only rows with the anchor's label count, or only those with another.
        """
        best = [np.empty((0, 3), dtype=np.int64) for _ in windows]
        needed = [low if low <= high else _HIGHEST for low, high in windows]
        taken, size = [], 0

        def score() -> None:
            at = np.concatenate([np.arange(a, b) for a, b in taken])
            at = at[((self.labels[at] == label) == same_label) & (self.rows[at] != row)]
            scores = np.clip(np.rint(self.vectors[at] @ anchor), _LOWEST, _HIGHEST).astype(np.int64)
            for w, (_, high) in enumerate(windows):
                near = np.flatnonzero((scores >= needed[w]) & (scores <= high))
                if len(near):
                    found = np.r_[best[w], np.c_[scores[near], self.ids[at[near]], self.rows[at[near]]]]
                    best[w] = found[np.lexsort((found[:, 2], found[:, 1], -found[:, 0]))[:k]]
                    if len(best[w]) == k:
                        needed[w] = max(needed[w], int(best[w][-1, 0]))

        for bound, start, end in self.cells(anchor):
            if bound + 1e-6 * (1 + abs(bound)) < min(needed):
                break
            taken.append((start, end))
            size += end - start
            if size >= AT_ONCE:
                score()
                taken, size = [], 0
        if taken:
            score()
        return best


def _search(members: DataFrame, seekers: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor, window, score, id, row)``: the first ``k`` rows of each anchor's windows over all shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("size", "shard", "seeks"))))
            ends = [at for at in range(1, len(keys) + 1) if at == len(keys) or keys[at] != keys[at - 1]]
            for start, end in zip([0, *ends], ends):
                part, (*here, seeks) = batch.slice(start, end - start), keys[start]
                if here != key:
                    key, held, index = here, [], None
                if not seeks:
                    held.append(part)
                    continue
                if index is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    columns = (table[c].to_numpy() for c in ("id", "row", "label"))
                    index, held = MultiIndex(_matrix(table["vector"].combine_chunks()), *columns), []
                out = []
                wanted = zip(_matrix(part["vector"]), *(part[c].to_pylist() for c in ("row", "label", "windows")))
                for vector, row, label, windows in wanted:
                    ranges = [(w["low"], w["high"]) for w in windows]
                    for w, found in zip(windows, index.search(vector, row, label, same_label, ranges, k)):
                        out.append(np.c_[np.full(len(found), row), np.full(len(found), w["of"]), found])
                columns = np.concatenate(out).astype(np.int64).T
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "window", "score", "id", "row"])

    dealt = members.select(
        "size", "shard", F.lit(False).alias("seeks"), "id", "row", "label", "vector", F.lit(None).cast(seekers.schema["windows"].dataType).alias("windows")
    ).unionByName(
        seekers.select(
            "size", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(True).alias("seeks"), "id", "row", "label", "vector", "windows"
        )
    )
    found = (
        dealt.repartition("size", "shard")
        .sortWithinPartitions("size", "shard", "seeks")
        .mapInArrow(run, "anchor long, window long, score long, id long, row long")
    )
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _hundredth(value: Column) -> Column:
    """A whole number by 100, rounded down, without a detour over doubles."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def mined_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    shard_rows: int = 131_072,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are multiplied by ``scale`` and rounded down, so that scores,
    inner products with the anchor, are whole numbers and equal everywhere
    (up to 2**53). Every row for which ``anchors`` holds is an anchor. Its
    positives are the ``n_positives`` other rows of its label with the highest
    scores; a positive's negatives are the ``n_negatives`` rows of other labels
    with the highest scores within ``window`` per cent of the positive's score.
    Equal scores go by the smaller id. Where there are fewer rows, all are
    returned, and a positive without a negative has no row.

    Rows take no part if the id, label or vector is null, the vector is empty or a
    component is null or not finite. Rows that repeat an id are rows of their
    own, vectors of different lengths do not meet, and other columns are left
    out. An empty table gives an empty one.

    Every shard holds at most about ``shard_rows`` rows in memory and every
    anchor visits each, so the work grows with anchors times rows where the
    bounds prune nothing.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
            F.transform(vector_col, lambda x: x.cast("double")).alias("raw"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0) & finite)
        .select(
            "id", "label", "is_anchor", F.size("raw").alias("size"), F.monotonically_increasing_id().alias("row"),
            F.transform("raw", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        )
    )
    rows = scratch.keep(rows)
    # as many shards as the cluster has cores, unless that would make them tiny or too big for a task
    cores = spark.sparkContext.defaultParallelism
    wanted = F.greatest(F.ceil(F.col("count") / shard_rows), F.least(F.lit(cores), F.ceil(F.col("count") / 2048)))
    members = rows.join(rows.groupBy("size").count().select("size", wanted.cast("int").alias("shards")), "size")
    members = members.withColumn("shard", F.pmod(F.xxhash64("row"), F.col("shards")).cast("int"))
    seekers = members.where("is_anchor")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    positives = scratch.keep(_search(members, seekers.withColumn("windows", everything), True, n_positives))
    low, high = (F.col("score") * share for share in window)
    windows = positives.groupBy(F.col("anchor").alias("row")).agg(
        F.collect_list(F.struct(F.col("rank").cast("long").alias("of"), (-_hundredth(-low)).alias("low"), _hundredth(high).alias("high"))).alias("windows")
    )
    negatives = _search(members, seekers.join(windows, "row"), False, n_negatives)
    ids = rows.where("is_anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    chosen = positives.select(
        "anchor", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        negatives.join(chosen, ["anchor", "window"]).join(ids, "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
