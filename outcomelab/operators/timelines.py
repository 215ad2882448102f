"""What held at a day, what came next, and how many were in a state: operators on dated rows.

None of them joins on a range of days. Rows of a patient are first reduced to one per day,
then sorted once together with the days that are asked for, so the work is that of one sort
and no patient has more rows in a task than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carried(value: str, by: str, *order: str | Column) -> Column:
    """The last ``value`` that is not NULL up to this row."""
    return F.last(value, ignorenulls=True).over(
        Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def status_on_days(episodes: DataFrame, records: DataFrame, days: dict[str, str]) -> DataFrame:
    """``episodes`` with the status of their patient on some of their days.

    ``episodes`` has distinct rows with ``patient`` and the date columns named by ``days``, whose
    values name the new columns. ``records`` has one row per ``patient`` and ``day`` with
    ``status``. The status is that of the last record on or before the day, also where that
    is NULL, and NULL without such a record or day.
    """
    own = F.struct(*episodes.columns)
    asked = [F.struct(F.col(day).alias("day"), F.lit(i).alias("kind"))
             for i, day in enumerate(days, 1)]
    events = episodes.select("patient", own.alias("episode"), F.inline(F.array(*asked)))
    both = (records.select("patient", "day", F.lit(0).alias("kind"), F.struct("status").alias("known"))
            .unionByName(events, allowMissingColumns=True))
    held = both.withColumn("known", carried("known", "patient", "day", "kind")).filter("kind > 0")
    statuses = [F.max(F.when((F.col("kind") == i) & F.col("day").isNotNull(), F.col("known.status")))
                .alias(name) for i, name in enumerate(days.values(), 1)]
    return held.groupBy("patient", "episode").agg(*statuses).select("episode.*", *days.values())


def next_other_event(ends: DataFrame, events: DataFrame) -> DataFrame:
    """``ends`` with ``next_day``: the patient's first event of another referral after ``day``.

    ``events`` has one row per ``patient`` and ``day`` with the number ``n`` of referrals that have
    their event then. ``own_day`` in ``ends`` is the day of the referral's own event, which doesn't
    count.
    """
    later = F.lead("day").over(Window.partitionBy("patient").orderBy("day"))
    coming = events.select("patient", "day", F.lit(0).alias("kind"),
                           F.struct("day", "n", later.alias("later")).alias("event"))
    both = coming.unionByName(ends.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    found = both.withColumn("event", carried("event", "patient", F.desc("day"), F.desc("kind")))
    alone = (F.col("own_day") == F.col("event.day")) & (F.col("event.n") == 1)
    return (found.filter("kind = 1")
            .withColumn("next_day", F.when(alone, F.col("event.later")).otherwise(F.col("event.day")))
            .select(*ends.columns, "next_day"))


def product_limit(lengths: DataFrame, by: str) -> DataFrame:
    """The product-limit estimate of staying, per ``by`` and ``day`` with an event.

    ``lengths`` has distinct (``by``, ``day``) with the numbers ``ended`` by an event and ``total``
    of spells of that length. The table has at most one row per group and day.
    """
    up = Window.partitionBy(by).orderBy("day")
    down = Window.partitionBy(by).orderBy(F.desc("day"))
    return (lengths.withColumn("at_risk", F.sum("total").over(down))
            .withColumn("stays", F.product(1 - F.col("ended") / F.col("at_risk")).over(up))
            .filter("ended > 0").select(by, "day", "at_risk", "ended", "stays"))


def running_totals(changes: DataFrame, by: str, measures: list[str], days: list) -> DataFrame:
    """Totals of all ``changes`` up to each of ``days``, per ``by``, from its first change on.

    ``changes`` has one row per group and ``day`` on which a measure changes. Its totals hold for
    the days that come before the next change, so ``changes`` is read once.
    """
    up = Window.partitionBy(by).orderBy("day")
    totals = changes.select(by, F.col("day").alias("since"), F.lead("day").over(up).alias("until"),
                            *[F.sum(m).over(up).alias(m) for m in measures])
    asked = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    held = F.filter(asked, lambda day: (day >= F.col("since"))
                    & (F.col("until").isNull() | (day < F.col("until"))))
    return totals.select(by, F.explode(held).alias("day"), *measures)
