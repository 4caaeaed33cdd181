"""What earns and costs clicks: expected clicks, drivers of change, decaying pages, monthly winners.

All reports read the current facts without NaN positions (``functions.facts``). Text is compared exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, between_days, safe_ratio
from rankscope.functions.facts import fact_is_valid, sound_facts, sound_measures_by_key

TAIL = 21


def landing_page(page: str = "page") -> Column:
    """A page without its query string and fragment, so tracking parameters don't matter."""
    return F.regexp_extract(page, "^[^?#]*", 0)


def with_usual_ctr(current: DataFrame) -> DataFrame:
    """Add ``usual``: the click-through rate of all facts at the same rounded-down position.

    The curve has one row a position and one for the tail. It reads the same columns of the same
    facts as its user, so Spark selects the current versions once for both.
    """
    place = F.least(F.floor("position"), F.lit(TAIL)).cast("int")
    curve = current.groupBy(place.alias("place")).agg(safe_ratio(F.sum("clicks"), F.sum("impressions")).alias("usual"))
    return current.withColumn("place", place).join(F.broadcast(curve), "place")


def in_period(value: Column | str, start: str, end: str) -> Column:
    """The sum of a value over the facts of a period; null without facts."""
    return F.sum(F.when(between_days("day", start, end), F.col(value) if isinstance(value, str) else value))


def expected_clicks(facts: DataFrame, start: str, end: str) -> DataFrame:
    """Each key's clicks in a period next to what its positions usually earn.

    The period and the named keywords are chosen by conditional sums and not by a filter, because a
    filter would split the version selection that the curve shares.
    """
    impressions = F.col("impressions")
    return (with_usual_ctr(sound_measures_by_key(facts)).groupBy(*KEY).agg(
        in_period(F.when(F.col("keyword").isNotNull(), impressions), start, end).alias("impressions"), in_period("clicks", start, end).alias("clicks"),
        in_period(F.col("position") * impressions, start, end).alias("weighted"),
        in_period(F.col("usual") * impressions, start, end).alias("expected_clicks"))
        .where("impressions is not null")
        .select(*KEY, "impressions", "clicks", safe_ratio(F.col("weighted"), impressions).alias("position"), "expected_clicks",
                safe_ratio(F.col("clicks"), F.col("expected_clicks")).alias("achieved")))


def click_change_drivers(facts: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Each property's change in clicks between two periods, split into causes that add up to it.

    For keys with facts in both periods, ``demand`` is what the change in impressions explains and
    ``ranking`` what the change in usual clicks of their positions explains, each at the mean of the other
    factor. ``gained`` and ``lost`` are clicks of keys in one period only. ``appeal`` is the rest.
    """
    sums = [in_period(v, *period).alias(f"{name}_{side}") for side, period in (("a", before), ("b", after))
            for name, v in (("i", "impressions"), ("k", "clicks"), ("e", F.col("usual") * F.col("impressions")))]
    keys = with_usual_ctr(sound_measures_by_key(facts)).groupBy(*KEY).agg(*sums).where("i_a is not null or i_b is not null")
    rate = {c: F.col(c) / F.col(f"i_{c[-1]}") for c in ("k_a", "k_b", "e_a", "e_b")}
    i_a, i_b, none = F.col("i_a"), F.col("i_b"), F.lit(0.0)
    parts = keys.groupBy("domain").agg(
        F.coalesce(F.sum("k_a"), F.lit(0)).alias("clicks_a"), F.coalesce(F.sum("k_b"), F.lit(0)).alias("clicks_b"),
        F.coalesce(F.sum((i_b - i_a) * (rate["k_a"] + rate["k_b"]) / 2), none).alias("demand"),
        F.coalesce(F.sum((rate["e_b"] - rate["e_a"]) * (i_a + i_b) / 2), none).alias("ranking"),
        F.coalesce(F.sum(F.when(i_a.isNull(), F.col("k_b"))), F.lit(0)).alias("gained"),
        F.coalesce(F.sum(F.when(i_b.isNull(), F.col("k_a"))), F.lit(0)).alias("lost"))
    appeal = F.col("clicks_b") - F.col("clicks_a") - F.col("demand") - F.col("ranking") - F.col("gained") + F.col("lost")
    return parts.select("domain", "clicks_a", "clicks_b", "demand", "ranking", appeal.alias("appeal"), "gained", "lost")


def most(keyword: str, amount: Column) -> Column:
    """The keyword with the greatest positive amount, and that amount; ties go to the smallest keyword."""
    return F.min(F.when(F.col(keyword).isNotNull() & (amount > 0), F.struct((-amount).alias("by"), F.col(keyword).alias("name"))))


def page_decay(facts: DataFrame, months: dict[str, tuple[str, str]]) -> DataFrame:
    """Landing pages whose clicks fall strictly from month to month, and the keyword that cost most.

    ``months`` maps a column ending to the first and last day, in order; a month without facts has
    no clicks. The loss of a keyword is what it brought in the first month less that in the last.
    """
    names = [f"clicks_{m}" for m in months]
    days = list(months.values())
    per_keyword = (sound_facts(facts.where(between_days("day", days[0][0], days[-1][1])))
                   .groupBy("domain", landing_page().alias("page"), "keyword")
                   .agg(*(F.coalesce(in_period("clicks", *d), F.lit(0)).alias(n) for n, d in zip(names, days))))
    pages = per_keyword.groupBy("domain", "page").agg(
        *(F.sum(n).alias(n) for n in names), most("keyword", F.col(names[0]) - F.col(names[-1])).alias("loss"))
    falls = reduce(Column.__and__, (F.col(a) > F.col(b) for a, b in zip(names, names[1:])))
    return pages.where(falls).select("domain", "page", *names, F.col("loss.name").alias("lost_keyword"),
                                     (-F.col("loss.by")).alias("lost_clicks"))


def landing_page_switches(facts: DataFrame) -> DataFrame:
    """Weeks in which another page leads a key than in the last earlier week with a leader.

    A page leads with over half of the key's impressions in a week that starts on Monday. Facts are
    dealt out by key once, which serves every step.
    """
    named = sound_facts(facts.where("keyword is not null"), KEY).withColumn("week", F.date_trunc("week", "day").cast("date"))
    pages = named.groupBy(*KEY, "week", landing_page().alias("page")).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(F.col("position") * F.col("impressions")).alias("weighted"))
    weeks = (pages.groupBy(*KEY, "week").agg(
        F.max_by("page", "impressions").alias("page"), F.max("impressions").alias("most"), F.sum("impressions").alias("all"),
        safe_ratio(F.sum("weighted"), F.sum("impressions")).alias("position"), F.sum("clicks").alias("clicks"))
        .where(2 * F.col("most") > F.col("all")))
    order = Window.partitionBy(*KEY).orderBy("week")
    columns = ["week", "page", "position", "clicks"]
    return (weeks.select("*", *(F.lag(c).over(order).alias(f"previous_{c}") for c in columns))
            .where("page <> previous_page").select(*KEY, *(name for c in columns for name in (c, f"previous_{c}"))))


def monthly_report(facts: DataFrame) -> DataFrame:
    """Each property's month against the month before, with the keywords that won and lost most clicks.

    A fact counts in its own month and, as the value to compare with, in the next; so no month is
    joined with another. Every property has a row from the table's second month with facts to its last.
    """
    month = F.trunc("day", "month")
    sides = F.explode(F.array(F.struct(month.alias("month"), F.lit(True).alias("now")),
                              F.struct(F.add_months(month, 1).alias("month"), F.lit(False).alias("now"))))

    def side(value: Column | str, now: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("now") == now, value)), F.lit(0))

    weighted = F.col("position") * F.col("impressions")
    per_keyword = (sound_measures_by_key(facts).select("*", sides.alias("side")).select("*", "side.*").groupBy("domain", "month", "keyword").agg(
        *(side(v, now).alias(f"{name}{n}") for n, now in (("", True), ("_before", False))
          for name, v in (("clicks", F.col("clicks")), ("impressions", F.col("impressions")), ("weighted", weighted)))))
    rise = F.col("clicks") - F.col("clicks_before")
    sums = ["clicks", "clicks_before", "impressions", "impressions_before", "weighted", "weighted_before"]
    found = per_keyword.groupBy("domain", "month").agg(
        most("keyword", rise).alias("won"), most("keyword", -rise).alias("lost"), *(F.sum(c).alias(c) for c in sums))
    valid = facts.where(fact_is_valid() & ~F.isnan("position"))
    months = valid.agg(F.array_sort(F.collect_set(month))).scalar()
    grid = valid.select("domain").distinct().withColumn("month", F.explode(F.sequence(
        F.get(months, 1), F.try_element_at(months, F.lit(-1)), F.expr("interval 1 month"))))
    count = {c: F.coalesce(c, F.lit(0)) for c in sums[:4]}
    return grid.join(found, ["domain", "month"], "left").select(
        "domain", "month", count["clicks"].alias("clicks"), count["clicks_before"].alias("previous_clicks"),
        count["impressions"].alias("impressions"), count["impressions_before"].alias("previous_impressions"),
        safe_ratio(F.col("weighted"), F.col("impressions")).alias("position"),
        safe_ratio(F.col("weighted_before"), F.col("impressions_before")).alias("previous_position"),
        F.col("won.name").alias("winner"), (-F.col("won.by")).alias("won"), F.col("lost.name").alias("loser"), (-F.col("lost.by")).alias("lost"))
