"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals the vectors out to inverted lists; what it leaves
over is cut into subspaces and coded by one byte each. A vector is compared
with the codes of every list that can hold a neighbour: table look-ups give
its distance to each decoded vector, and the stored decoding error says which
of them may be near enough. Those are checked by exact cosine. Both tests are
bounds, not estimates, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.scratch import Scratch

#: Room for rounding in the bounds; the exact check decides.
SLACK = 1e-3


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _squared(points, centres).argmin(axis=1)
        n = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Quantiser:
    coarse: np.ndarray
    #: For each subspace its columns and its code vectors.
    subspaces: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, n_subspaces: int = 8) -> Quantiser:
        coarse = k_means(sample, lists)
        rest = sample - coarse[_squared(sample, coarse).argmin(axis=1)]
        columns = [c for c in np.array_split(np.arange(sample.shape[1]), n_subspaces) if len(c)]
        return cls(coarse, [(c, k_means(rest[:, c], 256)) for c in columns])

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and decoding error of each vector."""
        own = _squared(units, self.coarse).argmin(axis=1)
        rest = units - self.coarse[own]
        codes = np.stack([_squared(rest[:, c], book).argmin(axis=1) for c, book in self.subspaces], axis=1)
        error = np.zeros(len(units))
        for s, (c, book) in enumerate(self.subspaces):
            error += ((rest[:, c] - book[codes[:, s]]) ** 2).sum(axis=1)
        return own, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, units: np.ndarray, own: np.ndarray, radius: float) -> np.ndarray:
        """Which lists up to its own each vector must visit.

        A list's members lie nearer to its centre than to any other, so the
        plane between two centres must be within ``radius``. The vector of the
        later list visits the earlier one, and each pair meets once.
        """
        far = _squared(units, self.coarse)
        between = np.sqrt(_squared(self.coarse, self.coarse))[own]
        to_plane = (far - far[np.arange(len(units)), own][:, None]) / np.maximum(2 * between, 1e-12)
        return ((to_plane <= radius + SLACK) | (between == 0)) & (np.arange(len(self.coarse)) <= own[:, None])

    def distances(self, units: np.ndarray, listed: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each decoded member of a list, from one table per subspace."""
        rest = units - self.coarse[listed]
        total = np.zeros((len(units), len(codes)), dtype=np.float32)
        for s, (c, book) in enumerate(self.subspaces):
            total += _squared(rest[:, c], book).astype(np.float32)[:, codes[:, s]]
        return np.sqrt(total)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of one length as doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _units(raw: np.ndarray) -> np.ndarray:
    return raw / np.sqrt((raw**2).sum(axis=1))[:, None]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as ``(a, b)``, at most one per id."""
    ids, flat = np.unique(np.r_[a, b], return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
    other = label != np.arange(len(ids))
    return ids[other], ids[label[other]]


def _compare(members: DataFrame, quantiser, threshold: float) -> DataFrame:
    """Rows ``(id, other, n)``: ``n`` links counted for ``id``, or with ``other`` a link that connects."""
    radius = float(np.sqrt(max(2 - 2 * threshold, 0)))

    def compare(own: dict, seekers: list[pa.RecordBatch]) -> pa.RecordBatch:
        n_own, a, b, counts = np.zeros(len(own["id"]), np.int64), [], [], []
        for batch in seekers:
            raw, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
            copies, home = batch.column("copies").to_numpy(), batch.column("home").to_numpy(zero_copy_only=False)
            units = _units(raw)
            for at in range(0, len(ids), 256):
                part = slice(at, at + 256)
                near = quantiser.value.distances(units[part], own["list"], own["codes"]) <= own["error"] + radius + SLACK
                # within its own list a vector meets the members with smaller ids
                near &= ~home[part, None] | (ids[part, None] > own["id"])
                i, j = np.nonzero(near)
                cosine = (units[part][i] * own["units"][j]).sum(axis=1)
                i, j = i[cosine >= threshold], j[cosine >= threshold]
                if len(i):
                    n_own += np.bincount(j, weights=copies[part][i], minlength=len(n_own)).astype(np.int64)
                    counts.append((ids[part], np.bincount(i, weights=own["copies"][j], minlength=len(ids[part]))))
                    x, y = _spanning(ids[part][i], own["id"][j])
                    a.append(x)
                    b.append(y)
        counts.append((own["id"], n_own))
        who, n = (np.concatenate(c).astype(np.int64) for c in zip(*counts))
        who, n = who[n > 0], n[n > 0]
        x, y = _spanning(np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.r_[who, x]),
                pa.array(np.r_[np.zeros(len(who), np.int64), y], mask=np.r_[np.ones(len(who), bool), np.zeros(len(x), bool)]),
                pa.array(np.r_[n, np.zeros(len(x), np.int64)]),
            ],
            ["id", "other", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, own = None, [], None

        def load(parts: list[pa.RecordBatch]) -> dict:
            table = pa.Table.from_batches(parts).combine_chunks()
            units = _units(_matrix(table["vector"].combine_chunks()))
            _, codes, error = quantiser.value.encode(units)
            return {
                "id": table["id"].to_numpy(), "copies": table["copies"].to_numpy(), "list": key[1],
                "units": units, "codes": codes, "error": error,
            }

        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("group", "list", "block", "seeks"))))
            at = 0
            while at < len(keys):
                stop = at
                while stop < len(keys) and keys[stop] == keys[at]:
                    stop += 1
                part, (*here, seeks) = batch.slice(at, stop - at), keys[at]
                at = stop
                if here != key:
                    key, held, own = here, [], None
                if not seeks:
                    held.append(part)
                elif held:
                    own = own or load(held)
                    yield compare(own, [part])

    return (
        members.repartition("group", "list", "block")
        .sortWithinPartitions("group", "list", "block", "seeks")
        .mapInArrow(run, "id long, other long, n long")
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    list_size: int = 2048,
    most_sampled: int = 20_000,
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of one label link at a cosine of ``threshold`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable, and ``kept`` marks the rows that carry it. Vectors that are
    null, empty, zero or not finite, and rows without a label, link with
    nothing; vectors of different lengths do not meet. Equal vectors are
    merged before the search and counted with their number; rows that repeat
    an id count as vectors of their own. The quantiser is fitted on at most
    ``most_sampled`` distinct vectors; every vector is indexed.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    raw = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), raw.alias("vector"))
    biggest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    finite = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (biggest > 0), F.lit(False)
    )
    usable = F.col("label").isNotNull() & finite
    # The length is part of the group, so vectors of different lengths never meet.
    usable_rows = rows.where(usable).select("id", F.struct("label", F.size("vector").alias("size")).alias("group"), "vector")
    distinct = scratch.keep(
        usable_rows.groupBy("group", F.xxhash64("vector").alias("hash"), "vector").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    found = None
    for size in [r[0] for r in distinct.select("group.size").distinct().collect()]:  # one per embedding model
        found_here = _search(distinct.where(F.col("group.size") == size), threshold, list_size, most_sampled)
        found = found_here if found is None else found.unionByName(found_here)
    if found is None:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    found = scratch.keep(found)
    counts = found.where("other is null").groupBy(F.col("id").alias("first_id")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
    classes = (
        distinct.join(counts, "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("group").alias("of_group"), "hash", F.col("vector").alias("of_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "first_id").alias("root"),
        )
    )
    same = (
        (F.xxhash64(usable_rows["vector"]) == classes["hash"])
        & (usable_rows["group"] == classes["of_group"])
        & (usable_rows["vector"] == classes["of_vector"])
    )
    linked = usable_rows.join(classes, same).select("id", "n", "root")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n"), F.col("id").alias("root"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_links"), F.col("root").alias("component_id"), (F.col("id") == F.col("root")).alias("kept")
    )


def _search(distinct: DataFrame, threshold: float, list_size: int, most_sampled: int) -> DataFrame:
    """Links among distinct vectors of one length."""
    context = distinct.sparkSession.sparkContext
    sample = distinct.select("hash", "first_id", "vector").orderBy("hash", "first_id").limit(most_sampled).select("vector").toPandas()
    largest = distinct.groupBy("group").count().agg(F.max("count")).first()[0]
    units = _units(np.array(sample["vector"].tolist(), dtype=np.float64))
    lists = int(np.clip(-(-largest // list_size), 1, max(len(units) // 40, 1)))
    quantiser = context.broadcast(Quantiser.fit(units, lists))
    radius = float(np.sqrt(max(2 - 2 * threshold, 0)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(_matrix(batch.column("vector"))) if len(batch) else np.empty((0, 1))
            if not len(units):
                continue
            own = _squared(units, quantiser.value.coarse).argmin(axis=1)
            visits = quantiser.value.probes(units, own, radius)
            row, listed = np.nonzero(visits)
            stored = np.arange(len(units))
            row, listed = np.r_[stored, row], np.r_[own, listed]
            seeks = np.r_[np.zeros(len(stored), bool), np.ones(len(row) - len(stored), bool)]
            out = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(listed.astype(np.int32)), pa.array(seeks), pa.array(listed == own[row])],
                [*out.schema.names, "list", "seeks", "home"],
            )

    source = distinct.select("group", F.col("first_id").alias("id"), "copies", "vector")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    dealt = source.mapInArrow(probe, f"{kinds}, list int, seeks boolean, home boolean")
    sizes = (
        dealt.where("not seeks").groupBy("group", "list").count()
        .select("group", "list", F.ceil(F.col("count") / (2 * list_size)).cast("int").alias("blocks"))
    )
    # A crowded list is held in several blocks, and those who seek in it visit each.
    block = F.when(F.col("seeks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    )
    members = dealt.join(sizes, ["group", "list"]).withColumn("block", F.explode(block)).drop("blocks")
    return _compare(members, quantiser, threshold)
