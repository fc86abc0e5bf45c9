"""Column expressions shared by the operators.

Everything here builds Catalyst expressions, so the work stays inside
whole-stage code generation; nothing runs Python per row. Expressions over the
96 slot columns are written as one SQL text each and parsed once by Spark,
rather than assembled from hundreds of small Column objects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS_PER_DAY = 96
HOURS_PER_DAY = 24

# Wide volume columns: one per quarter-hour slot, v00 .. v95.
SLOT_COLUMNS = [f"v{n:02d}" for n in range(SLOTS_PER_DAY)]

# Header of a daily volumes CSV, in order: three key columns, the 96 slot
# columns V00..V95, then four device summary columns.
EXPECTED_HEADER = (
    ["NB_SCATS_SITE", "QT_INTERVAL_COUNT", "NB_DETECTOR"]
    + [f"V{n:02d}" for n in range(SLOTS_PER_DAY)]
    + ["NM_REGION", "CT_RECORDS", "QT_VOLUME_24HOUR", "CT_ALARM_24HOUR"]
)


def col_sum(cols: list[Column]) -> Column:
    """Sum of a short list of columns as one expression."""
    return reduce(lambda a, b: a + b, cols)


def _slot_or_zero_sql(n: int) -> str:
    return f"coalesce(CAST({SLOT_COLUMNS[n]} AS BIGINT), 0L)"


def hour_sum_sql(h: int) -> str:
    """SQL: sum of the four slots of hour h, NULL slots as 0, negatives as given."""
    return " + ".join(_slot_or_zero_sql(4 * h + k) for k in range(4))


def hour_sum(h: int) -> Column:
    return F.expr(hour_sum_sql(h))


def hour_array() -> Column:
    """Array of the 24 hourly sums of one wide row."""
    return F.expr("array(" + ", ".join(hour_sum_sql(h) for h in range(HOURS_PER_DAY)) + ")")


def day_sum() -> Column:
    """Sum of all 96 slots of one wide row, NULL slots as 0."""
    return F.expr(" + ".join(_slot_or_zero_sql(n) for n in range(SLOTS_PER_DAY)))


def slot_stats() -> list[Column]:
    """Per wide row: count of non-empty slots, zeros, sum and sum of squares."""
    n = " + ".join(f"CASE WHEN {c} IS NULL THEN 0L ELSE 1L END" for c in SLOT_COLUMNS)
    z = " + ".join(f"CASE WHEN {c} = 0 THEN 1L ELSE 0L END" for c in SLOT_COLUMNS)
    s1 = " + ".join(_slot_or_zero_sql(k) for k in range(SLOTS_PER_DAY))
    s2 = " + ".join(f"coalesce(CAST({c} AS BIGINT) * CAST({c} AS BIGINT), 0L)" for c in SLOT_COLUMNS)
    return [F.expr(n).alias("n"), F.expr(z).alias("z"), F.expr(s1).alias("s1"), F.expr(s2).alias("s2")]


def hour_records() -> Column:
    """Per wide row: 24 structs (hour, n, s, mx, mn) over each hour's non-empty slots."""
    parts = []
    for h in range(HOURS_PER_DAY):
        cols = [SLOT_COLUMNS[4 * h + k] for k in range(4)]
        n = " + ".join(f"CASE WHEN {c} IS NULL THEN 0L ELSE 1L END" for c in cols)
        s = " + ".join(f"coalesce(CAST({c} AS BIGINT), 0L)" for c in cols)
        parts.append(f"named_struct('hour', {h}, 'n', {n}, 's', {s}, "
                     f"'mx', greatest({', '.join(cols)}), 'mn', least({', '.join(cols)}))")
    return F.expr("array(" + ", ".join(parts) + ")")


def first_max_position(arr: Column) -> Column:
    """0-based position of the first element equal to the array's maximum."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def round_half_even_long(x: Column) -> Column:
    """Round a double to a whole number, halves to even, as a long."""
    return F.rint(x).cast("long")


def slot_start_time(n: Column) -> Column:
    """'HH:MM' start of slot n; NULL outside 0..95."""
    minutes = n * 15
    text = F.format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60)
    return F.when(n.between(0, SLOTS_PER_DAY - 1), text)


def slot_timestamp(date_col: Column, n: Column) -> Column:
    """Start of slot n on a date, as a timestamp without zone."""
    return date_col.cast("timestamp_ntz") + F.expr("INTERVAL '15' MINUTE") * n


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI error)."""
    return F.try_divide(num, F.nullif(den, F.lit(0)))


def mape_rating(mape: Column) -> Column:
    """Rating of a percentage error, for display."""
    return (F.when(mape.isNull(), F.lit(None).cast("string"))
            .when(mape <= 3, "Excellent")
            .when(mape <= 5, "Good")
            .when(mape <= 10, "Fair")
            .otherwise("Poor"))


def pearson_strength(r: Column) -> Column:
    """Label of a correlation's strength, for display."""
    return (F.when(r >= 0.95, "Very strong")
            .when(r >= 0.90, "Strong")
            .when(r >= 0.85, "Moderate")
            .otherwise("Weak"))


def accuracy_badge(rel_error: Column) -> Column:
    """Badge for a mean relative forecast error."""
    return (F.when(rel_error < 0.05, "good")
            .when(rel_error < 0.10, "ok")
            .otherwise("warn"))


def most_frequent(value: Column, weight: Column | None = None) -> Column:
    """Aggregate: the most frequent value, ties to the smallest.

    With a weight column each row counts as that many occurrences; the input
    must then hold one row per value within the group.
    """
    if weight is None:
        return F.mode(value, deterministic=True)
    return F.min_by(value, F.struct((-weight).alias("w"), value.alias("v")))
