"""Public holidays worked out from date rules, for any range of years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps of the Gregorian computus (anonymous algorithm); each may use those before it.
EASTER_STEPS = [
    "year % 19 AS a", "year DIV 100 AS b", "year % 100 AS c", "b DIV 4 AS d", "b % 4 AS e", "(b + 8) DIV 25 AS f",
    "(b - f + 1) DIV 3 AS g", "(19 * a + b - d - g + 15) % 30 AS h", "c DIV 4 AS i", "c % 4 AS k",
    "(32 + 2 * e + 2 * i - h - k) % 7 AS l", "(a + 11 * h + 22 * l) DIV 451 AS m", "h + l - 7 * m + 114 AS n",
    "make_date(year, CAST(n DIV 31 AS int), CAST(n % 31 + 1 AS int)) AS easter",
]


def public_holidays(years: DataFrame) -> DataFrame:
    """``holiday_date`` and ``is_substitute`` for every holiday of the given years (``year`` int).

    1 and 26 January, 25 April, 25 and 26 December; Good Friday to Easter Monday; the second
    Mondays of March and June, the last Friday of September, the first Tuesday of November.
    For those in January and December that fall on a weekend, the next free weekday is a
    holiday too, marked as a substitute. A date that two rules give comes once.
    """
    def on(month: int, day: int) -> Column:
        return F.make_date("year", F.lit(month), F.lit(day))

    def after(month: int, day: int, weekday: str) -> Column:
        return F.next_day(on(month, day), weekday)

    dated = years.select("year").where(F.col("year").isNotNull()).distinct().selectExpr("year", *EASTER_STEPS)
    proper = [on(1, 1), on(1, 26), on(4, 25), on(12, 25), on(12, 26), *[F.date_add("easter", n) for n in range(-2, 2)],
              after(3, 7, "Mon"), after(6, 7, "Mon"), after(9, 23, "Fri"), after(10, 31, "Tue")]
    # 25 and 26 December follow each other, so their free weekdays are always the 27th and 28th.
    substitutes = [(on(1, 1), after(1, 1, "Mon")), (on(1, 26), after(1, 26, "Mon")),
                   (on(12, 25), on(12, 27)), (on(12, 26), on(12, 28))]
    days = [F.struct(day.alias("holiday_date"), F.lit(0).alias("is_substitute")) for day in proper]
    days += [F.struct(F.when(F.weekday(day) >= 5, free).alias("holiday_date"), F.lit(1).alias("is_substitute"))
             for day, free in substitutes]
    return (dated.select(F.inline(F.array(*days))).where(F.col("holiday_date").isNotNull())
            .groupBy("holiday_date").agg(F.min("is_substitute").alias("is_substitute")))


def years_around(rows: DataFrame, day: str = "date") -> DataFrame:
    """Every ``year`` from the one before the earliest day to the one after the latest."""
    span = rows.agg(F.year(F.min(day)).alias("first"), F.year(F.max(day)).alias("last")).where("first IS NOT NULL")
    return span.select(F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("year"))
