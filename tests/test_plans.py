"""Physical plans: no Python in the hot path, no nested-loop joins, pruned and pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from sanitas.plans import menu_queries as mq
from sanitas.plans import menus
from sanitas.plans import quality_queries as qq
from sanitas.sources.tables import read_menu_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLANNED = [mq.violation_report, mq.violation_ids_by_check, mq.item_violation_flags, mq.dish_violation_flags,
           mq.cleaning_step_counts, mq.cleaning_drop_audit, mq.repair_item_price, mq.repair_keep_latest,
           mq.dish_date_span, mq.window_group_extremes, mq.window_flag_duplicates, mq.window_last_per_key,
           mq.join_inner, mq.join_anti, mq.check_duplicate_page_numbers, qq.approx_price_quantiles_per_dish,
           qq.approx_distinct_dishes_per_year, qq.check_price_outliers]


@pytest.mark.parametrize("query", PLANNED, ids=lambda q: q.__name__)
def test_no_python_and_no_nested_loops(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
                   "CartesianProduct", "Exchange SinglePartition"):
        assert banned not in plan, banned


def test_cleaning_job_plan_has_no_single_partition_step(spark, sf0001):
    t = read_menu_tables(spark, sf0001)
    s = menus.cleaning_steps(t)
    plan = plan_of(menus.cleaned_items(s.I, s.B))
    assert "SinglePartition" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(mq.check_fk_item_dish(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,dish_id:bigint>" in plan


def test_literal_filters_reach_the_scan(spark, sf0001):
    plan = plan_of(mq.filter_between(spark, sf0001))
    assert "PushedFilters: [IsNotNull(price), GreaterThanOrEqual(price,0.25), LessThanOrEqual(price,2.0)]" in plan


def test_keep_latest_reduces_before_the_shuffle(spark, sf0001):
    plan = plan_of(mq.repair_keep_latest(spark, sf0001))
    assert "partial_max" in plan


def test_cleaning_job_shuffles_items_three_times_without_broadcasts(spark, sf0001):
    """With every join planned as a sort-merge join (as for large tables), the final items
    are shuffled by page, by dish and by the packed (dish, page) key, and no more."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        t = read_menu_tables(spark, sf0001)
        s = menus.cleaning_steps(t)
        plan = plan_of(menus.cleaned_items(s.I, s.B))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    top = plan[:plan.index("\n\n\n")]
    details = plan.split("\n\n")
    # Exchanges that move item rows: whole rows (they carry the position columns) or the
    # per-task latest rows of keep-latest (they carry its packed grouping key).
    item_shuffles = [d for d in details if d.lstrip().startswith("(") and "Exchange" in d.splitlines()[0]
                     and "hashpartitioning" in d and ("xpos" in d or "_groupingexpression" in d)]
    assert "BroadcastHashJoin" not in top
    assert top.count("SortMergeJoin") >= 3
    assert len(item_shuffles) == 3
