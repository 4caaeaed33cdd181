"""Jobs that help to keep watchlists useful: mend, compare and renew them from what people search.

Entries and stores come from each path's current, valid watchlist document. Text is compared exactly
unless stated.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rankscope.functions.columns import KEY, between_days
from rankscope.functions.facts import sound_facts, sound_measures_by_key
from rankscope.sources import watchlists as wl
from rankscope.sources.tables import search_facts, watch_docs

STORE = ["account", "domain", "country"]


def loose_form(keyword: str) -> str:
    """A keyword without accents, capitals and superfluous white space; letters such as ł stay."""
    bare = "".join(c for c in unicodedata.normalize("NFD", keyword) if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", bare.lower()).strip()


@F.pandas_udf(StringType())
def loose_forms(keywords: pd.Series) -> pd.Series:
    return keywords.map(loose_form, na_action="ignore")


# Else Spark infers a filter from joins on the form and computes it for every fact, and selects facts anew for that.
loose_forms = loose_forms.asNondeterministic()


def current_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores (account, domain, country, keywords) as listed, those without keywords included."""
    parsed = wl.parse_documents(wl.current_versions(watch_docs(spark, data_dir))).where("valid")
    return parsed.select("account", F.explode("stores").alias("store")).select("account", "store.*")


def searched(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Impressions and clicks of every key searched in the given (domain, country) places.

    Facts are added up first, so only sums are dealt out by place, where a large property would be one group.
    """
    sums = sound_measures_by_key(facts.where("keyword is not null")).groupBy(*KEY).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return sums.join(places, ["domain", "country"], "left_semi").select(*KEY, "impressions", "clicks")


def watchlist_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched keywords that nobody searches as written, with the searched keyword they stand for.

    A suggestion has the same loose form (see ``loose_form``), which is computed once for each
    distinct keyword; of several the one with most impressions is taken.
    """
    entries = wl.current_entries(watch_docs(spark, data_dir)).select("account", *KEY).distinct()
    found = searched(search_facts(spark, data_dir), entries.select("domain", "country").distinct())
    unmatched = entries.join(found, KEY, "left_anti")
    words = found.select("keyword").union(unmatched.select("keyword")).distinct().select("keyword", loose_forms("keyword").alias("form"))
    best = (found.join(words, "keyword").groupBy("domain", "country", "form")
            .agg(F.min(F.struct((-F.col("impressions")).alias("by"), "keyword")).alias("best")))
    return (unmatched.join(words, "keyword").join(best, ["domain", "country", "form"], "left")
            .select("account", *KEY, F.col("best.keyword").alias("suggestion"), (-F.col("best.by")).alias("impressions")))


def store_overlap(spark: SparkSession, data_dir: str, start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Pairs of an account's stores that people find by the same searches, and who gets the clicks.

    Pairs are formed only of stores of one account with the same keyword in the same country.
    """
    stores = current_stores(spark, data_dir).select("account", "domain").distinct()
    period = search_facts(spark, data_dir).where(between_days("day", start, end) & F.col("keyword").isNotNull())
    clicks = (sound_facts(period.join(stores, "domain", "left_semi")).groupBy(*KEY).agg(F.sum("clicks").alias("clicks"))
              .join(stores, "domain"))
    a, b = (clicks.withColumnsRenamed({"domain": f"domain_{side}", "clicks": f"clicks_{side}"}) for side in "ab")
    return (a.join(b, ["account", "country", "keyword"]).where("domain_a < domain_b")
            .groupBy("account", "country", "domain_a", "domain_b").agg(
                F.count("*").alias("shared"), F.count_if(F.col("clicks_a") > F.col("clicks_b")).alias("a_leads"),
                F.count_if(F.col("clicks_b") > F.col("clicks_a")).alias("b_leads"),
                F.sum("clicks_a").alias("clicks_a"), F.sum("clicks_b").alias("clicks_b")))


def top_keywords(found: DataFrame, percent: int) -> DataFrame:
    """The fewest keywords of each (domain, country) that hold ``percent`` of its clicks together.

    Taken by clicks, then impressions, then code point. Keywords with equal figures are counted
    first, so only those at the edge are ranked one by one.
    """
    place = ["domain", "country"]
    equal = found.where("clicks > 0").groupBy(*place, "clicks", "impressions").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*place)
    before = whole.orderBy(F.desc("clicks"), F.desc("impressions")).rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("clicks") * F.col("n")
    missing = (F.sum(amount).over(whole) * percent - F.coalesce(F.sum(amount).over(before), F.lit(0)) * 100) / (100 * F.col("clicks"))
    needed = equal.withColumn("take", F.least("n", F.ceil(missing))).where("take > 0")
    both = found.join(needed, [*place, "clicks", "impressions"])
    order = Window.partitionBy(*place, "clicks", "impressions").orderBy("keyword")
    edge = both.where("take < n").withColumn("rank", F.row_number().over(order)).where("rank <= take").drop("rank")
    return both.where("take = n").unionByName(edge).select(*KEY)


def watchlist_plan(spark: SparkSession, data_dir: str, start: str = "2025-06-01", end: str = "2025-08-31",
                   percent: int = 80) -> DataFrame:
    """What to keep, drop and add in every store's watchlist, from three months of searches."""
    stores = current_stores(spark, data_dir)
    listed = stores.select(*STORE, F.explode("keywords.keyword").alias("keyword")).distinct().withColumn("listed", F.lit(True))
    places = stores.select(*STORE).distinct()
    period = search_facts(spark, data_dir).where(between_days("day", start, end))
    found = searched(period, places.select("domain", "country").distinct())
    top = top_keywords(found, percent).join(places, ["domain", "country"]).withColumn("top", F.lit(True))
    action = F.when(F.col("listed").isNull(), "add").when(F.col("impressions").isNull(), "drop").otherwise("keep")
    return (listed.join(top, [*STORE, "keyword"], "full").join(found, KEY, "left")
            .select(*STORE, "keyword", action.alias("action"), F.coalesce("clicks", F.lit(0)).alias("clicks"),
                    F.coalesce("impressions", F.lit(0)).alias("impressions")))


def save_next_watchlists(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write every account's next watchlist document below ``root``, one file in a folder named by the account.

    Kept keywords keep the volume of their first listing, added ones have it blank.
    """
    def scalar(value: str):  # a quoted YAML scalar is written like a JSON string
        return F.regexp_extract(F.to_json(F.array(value)), r"^\[(.*)\]$", 1)

    volumes = wl.first_listing(wl.current_entries(watch_docs(spark, data_dir)), ["account"]).select("account", *KEY, "volume")
    plan = watchlist_plan(spark, data_dir).where("action <> 'drop'").join(volumes, ["account", *KEY], "left")
    entry = F.concat(F.lit("      - keyword: "), scalar("keyword"), F.lit("\n        volume: "), F.coalesce(F.col("volume").cast("string"), F.lit("")))
    keywords = plan.select(*STORE, F.struct("keyword", entry.alias("text")).alias("entry")).groupBy(*STORE).agg(
        F.array_sort(F.collect_list("entry"))["text"].alias("entries"))
    stores = current_stores(spark, data_dir).select(*STORE).distinct().join(keywords, STORE, "left")
    text = F.concat(F.lit("  - domain: "), scalar("domain"), F.lit("\n    country: "), scalar("country"), F.lit("\n    keywords:"),
                    F.coalesce(F.concat(F.lit("\n"), F.array_join("entries", "\n")), F.lit(" []")))
    documents = stores.groupBy("account").agg(F.array_sort(F.collect_list(F.struct("domain", "country", text.alias("text"))))["text"].alias("stores"))
    (documents.select("account", F.concat(F.lit("stores:\n"), F.array_join("stores", "\n")).alias("value"))
     .write.mode("overwrite").partitionBy("account").text(root))
