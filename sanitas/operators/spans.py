"""Observed date spans: the earliest and latest dated document a fact appears on.

A dish appears on items; an item lies on a page; a page belongs to a menu
that carries a typed date.  The span of a dish is the least and greatest
leniently parsed date over that chain.  Dates are parsed once per menu, and
the per-page date is attached to items before a single partial aggregate per
dish, so a very common dish is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.parsing import parse_date_lenient
from sanitas.functions.predicates import is_present
from sanitas.functions.values import nan_to_null


def page_dates(pages: DataFrame, menus: DataFrame, page_key: str = "id", page_menu: str = "menu_id",
               menu_key: str = "id", menu_date: str = "date") -> DataFrame:
    """One row per page that reaches a menu with a parseable date: ``_page``, ``_date``."""
    dated = (menus.select(F.col(menu_key).alias("_menu"), parse_date_lenient(menu_date).alias("_date"))
             .filter(F.col("_date").isNotNull()))
    return (pages.select(F.col(page_key).alias("_page"), F.col(page_menu).alias("_menu"))
            .join(dated, "_menu").select("_page", "_date"))


def fact_stats(facts: DataFrame, dates: DataFrame, fact_group: str = "dish_id",
               fact_page: str = "menu_page_id", value: str | None = None) -> DataFrame:
    """Per group: earliest and latest date reached and, optionally, min and max present value.

    Output columns: ``_group``, ``earliest_date``, ``latest_date`` and, when
    ``value`` is given, ``_min_value`` and ``_max_value`` (over present values
    of all the group's rows, dated or not).  Rows with a NULL group are left
    out; repeated rows do not change the result.
    """
    cols = [F.col(fact_group).alias("_group"), F.col(fact_page).alias("_page")]
    if value is not None:
        cols.append(nan_to_null(value).alias("_value"))
    slim = facts.select(*cols).filter(F.col("_group").isNotNull())
    joined = slim.join(dates, "_page", "left" if value is not None else "inner")
    aggs = [F.min("_date").alias("earliest_date"), F.max("_date").alias("latest_date")]
    if value is not None:
        aggs += [F.min("_value").alias("_min_value"), F.max("_value").alias("_max_value")]
    return joined.groupBy("_group").agg(*aggs)


def value_extremes(facts: DataFrame, group: str, value: str) -> DataFrame:
    """Per non-NULL group: ``_group``, least and greatest present value (``_min_value``, ``_max_value``)."""
    return (facts.filter(F.col(group).isNotNull())
            .groupBy(F.col(group).alias("_group"))
            .agg(F.min(F.when(is_present(value), F.col(value))).alias("_min_value"),
                 F.max(F.when(is_present(value), F.col(value))).alias("_max_value")))


def with_date_span(subjects: DataFrame, stats: DataFrame, key: str = "id") -> DataFrame:
    """Every subject row plus ``earliest_date`` and ``latest_date`` (NULL when it has none)."""
    spans = stats.select("_group", "earliest_date", "latest_date")
    return (subjects.join(spans, subjects[key] == spans["_group"], "left")
            .select(*subjects.columns, "earliest_date", "latest_date"))
