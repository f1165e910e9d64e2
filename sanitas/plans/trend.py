"""How the number of violations developed month by month as corrections to the items came in.

The checks do not run once for every month.  Each item version is judged once
and counts from the month it came to the month that replaced it; pairs and
dishes, whose state depends on several items, are followed by what changes in
each month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanitas.functions.parsing import utc_wall_clock
from sanitas.functions.predicates import span_is_valid
from sanitas.operators import spans
from sanitas.plans import menus
from sanitas.session import work_dir
from sanitas.sources.tables import MenuTables, read_menu_tables, read_table, write_table
from sanitas.streaming.edits import latest_versions

VALUES = ("menu_page_id", "price", "dish_id")


def month_number(time: str) -> Column:
    """Months since year 0, in UTC."""
    at = utc_wall_clock(time)
    return F.year(at) * 12 + F.month(at) - 1


def month_end_versions(items: DataFrame, edits: DataFrame) -> DataFrame:
    """Each item as it stood at the ends of the months ``since`` to before ``until`` (null: to the last one).

    ``since`` is 0 for items as they were before any edit.  The last edit of a
    month decides, so redeliveries and the order of arrival do not matter.
    """
    stored = latest_versions(items).select("id", F.lit(0).alias("since"), F.lit("stored").alias("op"), *VALUES, "created_at", "updated_at")
    last = edits.groupBy(F.col("item_id").alias("id"), month_number("event_time").alias("since")).agg(
        F.max(F.struct("event_time", "edit_id", "op", *VALUES)).alias("edit"), F.min("event_time").alias("first_time"))
    edited = last.select("id", "since", *[f"edit.{c}" for c in ("op", *VALUES)], utc_wall_clock("first_time").alias("created_at"),
                         utc_wall_clock("edit.event_time").alias("updated_at"))
    history = Window.partitionBy("id").orderBy("since")
    return stored.unionByName(edited).withColumns({
        "until": F.lead("since").over(history), "created_at": F.first("created_at").over(history)}).where("op != 'delete'").drop("op")


def _changes(counted: DataFrame, *keys: str) -> DataFrame:
    """By how much ``n`` changes in each month, from rows that count from ``since`` to before ``until``."""
    ends = F.array(F.struct(F.col("since").alias("month"), F.col("n").alias("change")),
                   F.struct(F.col("until").alias("month"), (-F.col("n")).alias("change")))
    return counted.select(*keys, F.inline(ends)).where("month is not null").groupBy(*keys, "month").agg(F.sum("change").alias("change"))


def _pair_changes(versions: DataFrame) -> DataFrame:
    """Changes in the number of items that share their dish and page with another one."""
    sizes = _changes(versions.groupBy(*menus.ITEM_PAIR, "since", "until").agg(F.count("*").alias("n")), *menus.ITEM_PAIR)
    history = Window.partitionBy(*menus.ITEM_PAIR).orderBy("month")
    shared = sizes.withColumn("size", F.sum("change").over(history)).withColumn("shared", F.when(F.col("size") > 1, F.col("size")).otherwise(0))
    return shared.select("month", (F.col("shared") - F.lag("shared", 1, 0).over(history)).alias("change"))


def _sound_dishes(t: MenuTables, versions: DataFrame, first: int, last: int) -> DataFrame:
    """A row for each month and dish whose stored years are those of its menus at the end of that month."""
    dated = versions.join(spans.page_dates(t.menu_page, t.menu), F.col("menu_page_id") == F.col("_page"))
    extremes = lambda low, high: (F.min(low).alias("earliest"), F.max(high).alias("latest"))
    months = F.sequence(F.greatest("since", F.lit(first)), F.coalesce(F.col("until") - 1, F.lit(last)))
    by_month = dated.groupBy("dish_id", "since", "until").agg(*extremes("_date", "_date")) \
                    .where(F.coalesce("until", F.lit(last + 1)) > first) \
                    .select("dish_id", "earliest", "latest", F.explode(months).alias("month")) \
                    .groupBy("dish_id", "month").agg(*extremes("earliest", "latest"))
    sound = (F.col("first_appeared") == F.year("earliest")) & (F.col("last_appeared") == F.year("latest")) \
        & span_is_valid("first_appeared", "last_appeared", menus.YEAR_LOW, menus.YEAR_HIGH)
    return t.dish.join(by_month, F.col("id") == F.col("dish_id")).where(sound).select("month")


def trend(spark: SparkSession, t: MenuTables, edits: DataFrame) -> DataFrame:
    """Violations of the seven checks at the end of every month: month (its first day), check_name, violations.

    Months run from the one before the earliest edit to that of the latest; without edits there are none.
    """
    first, last = edits.select(month_number("event_time").alias("m")).agg(F.min("m") - 1, F.max("m")).first()
    if first is None:
        return spark.createDataFrame([], "month date, check_name string, violations long")
    versions = write_table(month_end_versions(t.menu_item, edits), work_dir(spark, "versions"), "menu_item")

    # Pairs are followed apart, since their size differs from month to month.
    single = [(name, flag) for name, flag in menus.ITEM_CHECK_FLAGS if name != "check_duplicate_keys"]
    failing = menus.item_flags(versions, t.menu_page, t.dish, kept=("since", "until")).groupBy("since", "until").agg(
        *[F.sum(F.col(flag).cast("long")).alias(flag) for _, flag in single])
    per_check = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(flag).alias("n")) for name, flag in single])
    sound = _sound_dishes(t, versions, first, last).groupBy("month").agg(F.count("*").alias("n")).select(
        F.col("month").alias("since"), (F.col("month") + 1).alias("until"), (-F.col("n")).alias("n"))
    named = lambda name, changes: changes.select(F.lit(name).alias("check_name"), "month", "change")
    always = lambda rows: rows.agg(F.count("*").alias("change")).withColumn("month", F.lit(0))
    changes = reduce(DataFrame.unionByName, [
        _changes(failing.select("since", "until", F.inline(per_check)), "check_name"),
        named("check_duplicate_keys", _pair_changes(versions)),
        named("check_fk_page_menu", always(menus.orphan_pages(t.menu_page, t.menu))),
        named("check_year_span", always(t.dish)), named("check_year_span", _changes(sound))])

    grid = spark.range(first, last + 1).select(F.col("id").cast("int").alias("month"), F.explode(
        F.array(*map(F.lit, menus.CHECK_NAMES))).alias("check_name"), F.lit(0).alias("change"))
    totals = F.sum("change").over(Window.partitionBy("check_name").orderBy("month"))
    monthly = changes.withColumn("month", F.greatest("month", F.lit(first))).unionByName(grid) \
                     .groupBy("check_name", "month").agg(F.sum("change").alias("change")).withColumn("violations", totals)
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return monthly.where(F.col("month") <= last).select(day.alias("month"), "check_name", "violations")


def violation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations at the end of every month in which the edit feed corrected items."""
    return trend(spark, read_menu_tables(spark, data_dir), read_table(spark, data_dir, "item_edits"))
