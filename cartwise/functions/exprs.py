"""Column expressions shared by every feature.

All of them stay JVM-side (no Python UDF) so they fuse into whole-stage
codegen. Null inputs give null outputs; no expression can produce NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-part codes by hour of day: morning [6, 12), afternoon [12, 18),
# evening [18, 23), and "other" for 23 and 0..5.
MORNING, AFTERNOON, EVENING, OTHER = "M", "A", "E", "O"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_part(hour: Column | str) -> Column:
    """Day part of an hour: 'M' for 6..11, 'A' for 12..17, 'E' for 18..22, else 'O'."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h >= 6) & (h < 12), F.lit(MORNING))
        .when((h >= 12) & (h < 18), F.lit(AFTERNOON))
        .when((h >= 18) & (h < 23), F.lit(EVENING))
        .otherwise(F.lit(OTHER))
    )


def weekend(dow: Column | str) -> Column:
    """1 for weekday 0 or 6 (the weekend), 0 for 1..5, null for null."""
    d = _col(dow)
    return (
        F.when(d.isNull(), F.lit(None).cast("int"))
        .when((d > 0) & (d < 6), F.lit(0))
        .otherwise(F.lit(1))
    )


def round_half_even(x: Column | str) -> Column:
    """Round to the nearest integer, halves to even (6.5 -> 6, 7.5 -> 8), as int."""
    return F.bround(_col(x), 0).cast("int")


def round_half_even_double(x: Column | str) -> Column:
    """Half-even rounding kept as double."""
    return F.bround(_col(x), 0).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or null (never NaN or an error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def flag_above(x: Column | str, margin: float) -> Column:
    """1 when x > margin, else 0 (also for null x)."""
    return F.when(_col(x) > F.lit(float(margin)), F.lit(1)).otherwise(F.lit(0))


def z_score(value: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """(value - mean) / sd, 0 when sd is 0 or missing."""
    return F.coalesce(
        F.try_divide(_col(value).cast("double") - _col(mean), _col(sd)), F.lit(0.0)
    )


def ids_text(ids: Column | str) -> Column:
    """Distinct ids of an array, ascending numeric, joined by single spaces."""
    return F.array_join(
        F.transform(F.array_sort(F.array_distinct(_col(ids))), lambda x: x.cast("string")), " "
    )
