"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting turns targets for each property by itself into
one factor per value, whose product is the chance of a document to be taken.
Every value has its own target, however rare it is. No document can be taken
more than once, so factors are fitted for chances of at most 1, and the sample is
made as large as the scarcest value allows. The fit works on a table of
token totals by combination of values: in memory where it is short, and by
Spark, one aggregation and join per property and round, where it is long.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.scratch import Scratch

#: Topic: strings that tell it. The first that fits counts, and a text without any is prose.
TOPICS = {"legal": ("License", "Copyright"), "contact": ("@",), "tables": (" | ",)}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    found = F.lit("prose")
    for name, marks in reversed(topics.items()):
        found = F.when(reduce(Column.__or__, (text.contains(m) for m in marks)), name).otherwise(found)
    return F.coalesce(found, F.lit("prose"))


#: A fit ends when a round moves less than this share of the sampled tokens.
PRECISE = 1e-6
#: How far a value's share may stay from its target before the sample is made smaller.
TOLERATED = 0.005
#: How often it is made smaller, by a fifth each time. Targets that contradict each other are never met.
SMALLER = 12
MOST = 1e60


def rake(
    cells: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], total: float | None = None, rounds: int = 500, precise: float = PRECISE
) -> list[np.ndarray]:
    """Factors by property under which the masses ``cells`` meet every target share.

    ``codes`` has a row of value numbers for each cell. With ``total`` the
    masses add up to it, and none grows.
    """
    factors = [np.ones(len(t)) for t in targets]

    def masses() -> np.ndarray:
        weight = np.prod([f[codes[:, k]] for k, f in enumerate(factors)], axis=0)
        return cells * (weight if total is None else np.minimum(weight, 1.0))

    before = masses()
    for _ in range(rounds):
        for d, target in enumerate(targets):
            mass = masses()
            have = np.bincount(codes[:, d], weights=mass, minlength=len(target)) / (total or mass.sum())
            # the factor of a value that falls short would grow without end
            factors[d] = np.minimum(factors[d] * np.divide(target, have, out=np.ones_like(have), where=have > 0), MOST)
        now = masses()
        moved, before = np.abs(now - before).sum() / now.sum(), now
        if moved < precise:
            break
    return factors


def _with_targets(
    cells: DataFrame, names: list[str], total: float, targets: dict[str, dict[str | None, float]], temper: float
) -> DataFrame:
    """``cells`` with ``want_<n>``, the share of the tokens that the n-th property's value is to have."""
    for d, name in enumerate(names):
        values = cells.groupBy(F.col(name).alias("value")).agg(F.sum("tokens").alias("have")).where("have > 0")
        if name in targets:
            schema = T.StructType([T.StructField("named", T.StringType()), T.StructField("want", T.DoubleType())])
            given = cells.sparkSession.createDataFrame([(v, float(x)) for v, x in targets[name].items()], schema)
            values = values.join(given, values["value"].eqNullSafe(given["named"]), "left").select("value", F.coalesce("want", F.lit(0.0)).alias("want"))
        else:
            values = values.select("value", F.pow(F.col("have") / total, F.lit(temper)).alias("want"))
        whole = values.agg(F.sum("want")).first()[0]
        if not whole:
            raise ValueError(f"no document has a {name} that the targets name")
        values = values.select("value", (F.col("want") / whole).alias(f"want_{d}"))
        cells = cells.join(values, cells[name].eqNullSafe(values["value"]), "left").drop("value").fillna(0.0, [f"want_{d}"])
    return cells


def _largest_sample(cells: DataFrame, names: list[str], total: float) -> float:
    """Tokens of the largest sample in which no value needs more tokens than there are.

    Very rare values may fall short, up to a share of ``TOLERATED`` in all, so
    that a single odd document does not thin out the rest.
    """
    sizes, steps = [], [total * 0.65**n for n in range(40)]
    for d, name in enumerate(names):
        values = cells.groupBy(name).agg(F.sum("tokens").alias("have"), F.first(f"want_{d}").alias("want")).where("want > 0")
        values = values.select("want", (F.col("have") / F.col("want")).alias("most"))
        short = values.agg(*[F.sum(F.when(F.col("most") < step, F.col("want")).otherwise(0.0)) for step in steps]).first()
        least = next((step for step, share in zip(steps, short) if share <= TOLERATED), 0.0)
        sizes.append(values.where(F.col("most") >= least).agg(F.min("most")).first()[0])
    return min(sizes)


def _raked_in_memory(cells: DataFrame, names: list[str], size: float) -> DataFrame:
    rows = cells.collect()
    tokens = np.array([r["tokens"] for r in rows])
    codes, shares = np.empty((len(rows), len(names)), np.int64), []
    for d, name in enumerate(names):
        numbers: dict[str | None, int] = {}
        codes[:, d] = [numbers.setdefault(r[name], len(numbers)) for r in rows]
        shares.append(np.zeros(len(numbers)))
        shares[d][codes[:, d]] = [r[f"want_{d}"] for r in rows]
    for _ in range(SMALLER):
        factors = rake(tokens, codes, shares, size)
        chance = np.minimum(np.prod([f[codes[:, d]] for d, f in enumerate(factors)], axis=0), 1.0)
        sampled = tokens * chance
        off = [np.abs(np.bincount(codes[:, d], sampled, len(w)) / sampled.sum() - w).max() for d, w in enumerate(shares)]
        if max(off) < TOLERATED:
            break
        size *= 0.8
    found = [(*(r[n] for n in names), float(c)) for r, c in zip(rows, chance)]
    schema = T.StructType([*(cells.schema[n] for n in names), T.StructField("chance", T.DoubleType())])
    return F.broadcast(cells.sparkSession.createDataFrame(found, schema))


def _raked_by_spark(cells: DataFrame, names: list[str], size: float, scratch: Scratch, rounds: int = 500) -> DataFrame:
    mass = F.col("tokens") * F.least("weight", F.lit(1.0))
    for _ in range(SMALLER):
        now = scratch.keep(cells.withColumn("weight", F.lit(1.0)))
        for _ in range(rounds):
            new = now.withColumn("old", mass)
            for d, name in enumerate(names):
                have = new.groupBy(F.col(name).alias("value")).agg(F.sum(mass).alias("have"))
                change = F.when(F.col("have") > 0, F.col(f"want_{d}") * size / F.col("have")).otherwise(1.0)
                new = new.join(have, new[name].eqNullSafe(have["value"])).withColumn("weight", F.least(F.col("weight") * change, F.lit(MOST))).drop("value", "have")
            new = scratch.keep(new)
            scratch.drop(now)
            moved = new.agg(F.sum(F.abs(mass - F.col("old"))) / F.sum(mass)).first()[0]
            now = new.drop("old")
            now._scratch_path = new._scratch_path
            if moved < PRECISE:
                break
        whole, off = now.agg(F.sum(mass)).first()[0], 0.0
        for d, name in enumerate(names):
            shares = now.groupBy(name).agg((F.sum(mass) / whole).alias("have"), F.first(f"want_{d}").alias("want"))
            off = max(off, shares.agg(F.max(F.abs(F.col("have") - F.col("want")))).first()[0])
        if off < TOLERATED:
            break
        size *= 0.8
    return now.select(*names, F.least("weight", F.lit(1.0)).alias("chance"))


def fit_mix(
    docs: DataFrame,
    names: list[str],
    tokens: str,
    targets: dict[str, dict[str | None, float]] | None = None,
    temper: float = 0.8,
    most_in_memory: int = 50_000,
) -> DataFrame:
    """``(*names, chance)`` for every combination of values in the columns ``names`` of ``docs``.

    The chances meet ``targets``, shares of the tokens by property and value.
    Null is a value like any other, and a value that a property's targets do
    not name is not sampled. A property without targets gets its present
    shares to the power ``temper``, which gives small sources more weight and
    large ones less. The sample is as large as the targets allow, and they are
    met to within half a point unless they contradict each other. Up to ``most_in_memory``
    combinations are fitted in memory.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    cells = scratch.keep(docs.groupBy(*names).agg(F.sum(tokens).cast("double").alias("tokens")))
    n_cells, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not total:
        return cells.select(*names, F.lit(1.0).alias("chance"))
    cells = scratch.keep(_with_targets(cells, names, total, targets or {}, temper))
    size = _largest_sample(cells, names, total)
    if n_cells <= most_in_memory:
        return _raked_in_memory(cells, names, size)
    return _raked_by_spark(cells, names, size, scratch)


def with_chances(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", seed: int = 11, **settings
) -> DataFrame:
    """``docs`` with ``mix_topic``, ``mix_tokens``, ``mix_chance`` and ``mix_taken``.

    A token is a word between white space. Texts without words weigh nothing
    and follow their source, language and topic. Targets name these properties
    ``source``, ``lang`` and ``topic``.
    The draw depends on the id and ``seed`` alone, so repeated rows share it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.withColumns(
        {"mix_topic": topic_of(text), "mix_tokens": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")}
    )
    names = ["source", "lang", "topic"]
    columns = [F.col(source_col), F.col(lang_col), F.col("mix_topic")]
    mix = fit_mix(measured.select(*(c.cast("string").alias(n) for c, n in zip(columns, names)), "mix_tokens"), names, "mix_tokens", **settings)
    mix = mix.select(*(F.col(n).alias(f"_mix_{n}") for n in names), F.col("chance").alias("mix_chance"))
    same = reduce(Column.__and__, (c.cast("string").eqNullSafe(F.col(f"_mix_{n}")) for c, n in zip(columns, names)))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    found = measured.join(mix, same, "left").drop(*(f"_mix_{n}" for n in names))
    return found.withColumn("mix_taken", draw < F.col("mix_chance"))


def sampled(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang", **settings
) -> DataFrame:
    """The rows of ``docs`` that the draw takes, with their own columns only, whatever their names."""
    properties = {"doc_id": id_col, "text": text_col, "source": source_col, "lang": lang_col}
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    rows = docs.select(whole, *(F.col(f"`{c}`").alias(name) for name, c in properties.items()))
    return with_chances(rows, **settings).where("mix_taken").select("document.*")
