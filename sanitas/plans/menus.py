"""The restaurant-menu configuration: seven integrity checks and the cleaning job.

Tables: ``menu 1-< menu_page 1-< menu_item >-1 dish``.  Item audit times
arrive as "YYYY-MM-DD HH:MM:SS UTC" text and are parsed (strictly) wherever a
rule compares them; the cleaning job returns them parsed.

Checks (each returns offending ids, one row per offending row):

* ``duplicate_pairs``     items sharing (dish_id, menu_page_id) with another item
* ``bad_time_order``      items where created_at <= updated_at does not hold
* ``orphan_pages``        pages whose menu_id names no menu
* ``orphan_item_pages``   items whose menu_page_id names no page (one hop)
* ``orphan_item_dishes``  items whose dish_id names no dish
* ``bad_year_span``       dishes failing the year-range or year-consistency rule
* ``bad_prices``          items whose price lies outside their dish's bounds
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from sanitas.functions.parsing import parse_utc_timestamp
from sanitas.functions.predicates import fails, span_is_valid, within
from sanitas.operators import audit, checks, repairs, spans
from sanitas.operators.keys import group_sizes, null_safe_match
from sanitas.session import work_dir
from sanitas.sources.tables import MenuTables, write_table

ITEM_PAIR = ("dish_id", "menu_page_id")
# Plausible years of a dish's first and last menu, both inclusive.
YEAR_LOW, YEAR_HIGH = 1800, 2024

# The seven checks of the violation report, in report order.
CHECK_NAMES = ("check_duplicate_keys", "check_timestamp_order", "check_fk_page_menu",
               "check_fk_item_page", "check_fk_item_dish", "check_year_span", "check_price_bounds")


# ---------------------------------------------------------------- parsing

def parsed_times(items: DataFrame) -> DataFrame:
    """Items with created_at and updated_at as UTC timestamp_ntz (strict: bad text fails the job)."""
    schema = {f.name: f.dataType for f in items.schema.fields}
    if all(isinstance(schema[c], TimestampNTZType) for c in ("created_at", "updated_at")):
        return items
    return items.withColumns({c: parse_utc_timestamp(c, schema[c]) for c in ("created_at", "updated_at")})


def updated_instant(items: DataFrame):
    """updated_at as an instant, whatever form the column has."""
    return parse_utc_timestamp("updated_at", items.schema["updated_at"].dataType)


# ---------------------------------------------------------------- checks

def duplicate_pairs(items: DataFrame) -> DataFrame:
    return checks.duplicate_key_rows(items, ITEM_PAIR).select("id")


def bad_time_order(items: DataFrame) -> DataFrame:
    return checks.out_of_order_rows(parsed_times(items), "created_at", "updated_at").select("id")


def orphan_pages(pages: DataFrame, menus: DataFrame) -> DataFrame:
    return checks.orphan_rows(pages, "menu_id", menus, "id").select("id")


def orphan_item_pages(items: DataFrame, pages: DataFrame) -> DataFrame:
    return checks.orphan_rows(items, "menu_page_id", pages, "id").select("id")


def orphan_item_dishes(items: DataFrame, dishes: DataFrame) -> DataFrame:
    return checks.orphan_rows(items, "dish_id", dishes, "id").select("id")


def items_on_orphan_pages(items: DataFrame, pages: DataFrame, menus: DataFrame) -> DataFrame:
    """Items whose page exists but whose page's menu does not (the cascade the one-hop check misses)."""
    return checks.transitive_orphan_rows(items, "menu_page_id", pages, "id", "menu_id",
                                         menus, "id").select("id")


PAGE_POSITION = ("menu_id", "page_number")


def duplicate_page_positions(pages: DataFrame) -> DataFrame:
    """Pages that claim the same position (menu_id, page_number) as another page.

    Two scans filed as the same page of one menu mean one of them is
    misfiled or a repeated upload.  Pages with a missing menu or page number
    claim no position and are not compared.
    """
    positioned = pages.filter(F.col("menu_id").isNotNull() & F.col("page_number").isNotNull())
    return checks.duplicate_key_rows(positioned, PAGE_POSITION).select("id")


def bad_prices(items: DataFrame, dishes: DataFrame) -> DataFrame:
    return checks.out_of_bounds_rows(items, "dish_id", "price", dishes, "id",
                                     "lowest_price", "highest_price").select("id")


def dish_spans(t: MenuTables) -> DataFrame:
    """Every dish plus the earliest and latest date of the dated menus it appears on."""
    stats = spans.fact_stats(t.menu_item, spans.page_dates(t.menu_page, t.menu))
    return spans.with_date_span(t.dish, stats)


def bad_year_range(dishes: DataFrame, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> DataFrame:
    return checks.invalid_span_rows(dishes, "first_appeared", "last_appeared", low, high).select("id")


def inconsistent_years(t: MenuTables) -> DataFrame:
    return checks.inconsistent_span_rows(dish_spans(t), "first_appeared", "last_appeared",
                                         "earliest_date", "latest_date").select("id")


def dish_flags(t: MenuTables, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> DataFrame:
    """Per dish: years of its dated menus and the two year-rule flags (never NULL)."""
    d = dish_spans(t)
    consistent = ((F.col("first_appeared") == F.year("earliest_date"))
                  & (F.col("last_appeared") == F.year("latest_date")))
    return d.select("id",
                    F.year("earliest_date").alias("earliest_year"),
                    F.year("latest_date").alias("latest_year"),
                    (~span_is_valid("first_appeared", "last_appeared", low, high)).alias("bad_range"),
                    fails(consistent).alias("inconsistent"))


def bad_year_span(t: MenuTables, low: int = YEAR_LOW, high: int = YEAR_HIGH) -> DataFrame:
    """Dishes failing either year rule, each once (dish ids are unique, so one pass suffices)."""
    flags = dish_flags(t, low, high)
    return flags.filter(F.col("bad_range") | F.col("inconsistent")).select("id")


def item_flags(items: DataFrame, pages: DataFrame, dishes: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """One row per item row with the five item-level check flags (never NULL) and the columns ``kept``.

    Computed in one pass over the items: the pair sizes (a partial aggregate),
    the page keys and the dish bounds are each joined once, and the dish join
    serves both the orphan-dish flag and the price-bounds flag.  The times are
    compared first, so that the joins move only keys, price and a flag.
    """
    needed = dict.fromkeys(("id", *ITEM_PAIR, "price", *kept))
    t = parsed_times(items).select(*needed, fails(F.col("created_at") <= F.col("updated_at")).alias("bad_time_order"))
    sizes = group_sizes(t, ITEM_PAIR)
    with_sizes = t.join(sizes, null_safe_match(t, sizes, [(k, f"_g{i}") for i, k in enumerate(ITEM_PAIR)]),
                        "left")
    page_keys = pages.select(F.col("id").alias("_page_key")).distinct()
    with_pages = with_sizes.join(page_keys, with_sizes["menu_page_id"] == page_keys["_page_key"], "left")
    bounds = dishes.select(F.col("id").alias("_dish_key"), F.col("lowest_price").alias("_low"),
                           F.col("highest_price").alias("_high"))
    paired = with_pages.join(bounds, with_pages["dish_id"] == bounds["_dish_key"], "left")
    return paired.select(
        "id", *kept,
        F.coalesce(F.col("_group_rows") > 1, F.lit(False)).alias("duplicate_pair"),
        "bad_time_order",
        F.col("_page_key").isNull().alias("orphan_page"),
        F.col("_dish_key").isNull().alias("orphan_dish"),
        (F.col("_dish_key").isNotNull() & ~within("price", "_low", "_high")).alias("price_out_of_bounds"))


# Item-level checks of the report and the flag of ``item_flags`` that marks each.
ITEM_CHECK_FLAGS = (("check_duplicate_keys", "duplicate_pair"), ("check_timestamp_order", "bad_time_order"),
                    ("check_fk_item_page", "orphan_page"), ("check_fk_item_dish", "orphan_dish"),
                    ("check_price_bounds", "price_out_of_bounds"))


def violations_by_check(t: MenuTables) -> DataFrame:
    """Every violation of the seven checks as (check_name, id), repeats kept.

    The five item-level checks come from one pass over ``item_flags``: each
    item row yields one row per flag it raises.
    """
    flags = item_flags(t.menu_item, t.menu_page, t.dish)
    raised = F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in ITEM_CHECK_FLAGS])
    item_rows = (flags.select(F.explode(raised).alias("check_name"), "id")
                 .filter(F.col("check_name").isNotNull()))
    tag = lambda name, ids: ids.select(F.lit(name).alias("check_name"), F.col("id"))
    return (item_rows
            .unionByName(tag("check_fk_page_menu", orphan_pages(t.menu_page, t.menu)))
            .unionByName(tag("check_year_span", bad_year_span(t))))


def violation_counts(t: MenuTables) -> DataFrame:
    """Seven rows (check_name, violations): rows each check returns, zeros included.

    The five item-level checks are summed from ``item_flags`` (one pass over
    the items), the page and dish checks are counted directly; only seven rows
    reach the driver when the result is collected.
    """
    flags = item_flags(t.menu_item, t.menu_page, t.dish)
    as_long = lambda c: F.sum(F.col(c).cast("long"))
    item_counts = flags.agg(as_long("duplicate_pair").alias("check_duplicate_keys"),
                            as_long("bad_time_order").alias("check_timestamp_order"),
                            as_long("orphan_page").alias("check_fk_item_page"),
                            as_long("orphan_dish").alias("check_fk_item_dish"),
                            as_long("price_out_of_bounds").alias("check_price_bounds"))
    item_names = ("check_duplicate_keys", "check_timestamp_order", "check_fk_item_page",
                  "check_fk_item_dish", "check_price_bounds")
    stacked = ", ".join(f"'{n}', `{n}`" for n in item_names)
    item_rows = item_counts.selectExpr(f"stack({len(item_names)}, {stacked}) as (check_name, violations)")
    count_rows = lambda name, df: df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")
    rows = (item_rows
            .unionByName(count_rows("check_fk_page_menu", orphan_pages(t.menu_page, t.menu)))
            .unionByName(count_rows("check_year_span", bad_year_span(t))))
    return rows.select("check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


# ---------------------------------------------------------------- cleaning job

STEPS = (  # (step_no, step, table the step returns)
    (1, "repair_timestamp_order", "menu_item"),
    (2, "repair_fk_page_menu", "menu_page"),
    (3, "repair_fk_item_page", "menu_item"),
    (4, "repair_year_span", "dish"),
    (5, "repair_price_bounds", "dish"),
    (6, "repair_item_price", "menu_item"),
    (7, "repair_keep_latest", "menu_item"),
    (8, "repair_fk_item_dish", "menu_item"),
)


def repair_timestamp_order(items: DataFrame) -> DataFrame:
    """Parse audit times; where created_at <= updated_at fails, updated_at takes created_at."""
    return repairs.enforce_order(parsed_times(items), "created_at", "updated_at")


def repair_fk_page_menu(pages: DataFrame, menus: DataFrame) -> DataFrame:
    return repairs.drop_orphans(pages, "menu_id", menus, "id")


def repair_fk_item_page(items: DataFrame, pages: DataFrame) -> DataFrame:
    return repairs.drop_orphans(items, "menu_page_id", pages, "id")


def repair_fk_item_dish(items: DataFrame, dishes: DataFrame) -> DataFrame:
    return repairs.drop_orphans(items, "dish_id", dishes, "id")


def repair_year_span(menus: DataFrame, pages: DataFrame, items: DataFrame, dishes: DataFrame,
                     stats: DataFrame | None = None) -> DataFrame:
    """Overwrite the dish years from its dated menus; drop dishes on no dated menu."""
    if stats is None:
        stats = spans.fact_stats(items, spans.page_dates(pages, menus))
    return repairs.recompute_span(dishes, stats, "first_appeared", "last_appeared")


def repair_price_bounds(items: DataFrame, dishes: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Fill missing dish bounds from the least and greatest present item price."""
    if stats is None:
        stats = spans.value_extremes(items, "dish_id", "price")
    return repairs.fill_bounds(dishes, stats, "lowest_price", "highest_price")


def completed_prices(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Items with their completed bounds and imputed price before capping (``_lo``, ``_hi``, ``_p``)."""
    return repairs.completed_bounds(items, dishes, "dish_id", "price", "id", "lowest_price", "highest_price")


def repair_item_price(items: DataFrame, dishes: DataFrame, how: str = "left",
                      distinct: bool = True) -> DataFrame:
    """Impute and cap item prices from dish bounds; drop high_price and whole-row repeats."""
    return repairs.impute_and_cap(items, dishes, "dish_id", "price", "id", "lowest_price",
                                  "highest_price", drop=("high_price",), how=how, distinct=distinct)


def repair_keep_latest(items: DataFrame) -> DataFrame:
    """Keep the latest-updated item per (dish_id, menu_page_id); NULL updated_at is latest, then highest id."""
    return repairs.keep_latest(items, ITEM_PAIR, "updated_at", "id", order_key=updated_instant(items))


class CleaningSteps(NamedTuple):
    """Every intermediate table of the cleaning job, in job order (all lazy)."""

    T: DataFrame  # items with repaired audit times
    P: DataFrame  # pages whose menu exists
    I: DataFrame  # items on kept pages
    D: DataFrame  # dishes with years from their dated menus
    B: DataFrame  # dishes with filled bounds
    J: DataFrame  # items with imputed and capped prices
    K: DataFrame  # latest item per (dish_id, menu_page_id)
    F: DataFrame  # items whose dish was kept


def cleaning_steps(t: MenuTables, materialize: bool = False) -> CleaningSteps:
    """The cleaning job as eight steps, each seeing its predecessor's output.

    The dish years and the fill values for missing bounds are both per-dish
    aggregates of the kept items, so they come from one partial aggregate
    over the items joined to their page's menu date.

    With ``materialize`` the tables that several later steps read (kept
    items, filled dishes, priced items, latest items) are written below the
    shared checkpoint folder as they are built, so an audit that compares
    every step's input and output computes each step once and reads back only
    the columns it compares.
    """
    keep = (lambda df: write_table(df, work_dir(df.sparkSession, "steps"), "step")) if materialize else (lambda df: df)
    T = repair_timestamp_order(t.menu_item)
    P = repair_fk_page_menu(t.menu_page, t.menu)
    I = keep(repair_fk_item_page(T, P))
    stats = spans.fact_stats(I, spans.page_dates(P, t.menu), value="price")
    D = repair_year_span(t.menu, P, I, t.dish, stats=stats)
    B = keep(repair_price_bounds(I, D, stats=stats))
    J = keep(repair_item_price(I, B))
    K = keep(repair_keep_latest(J))
    F_ = repair_fk_item_dish(K, B)
    return CleaningSteps(T, P, I, D, B, J, K, F_)


def cleaned_items(I: DataFrame, B: DataFrame) -> DataFrame:
    """The job's final items from the kept items and the repaired dishes, in fewer shuffles.

    Equal to ``repair_fk_item_dish(repair_keep_latest(repair_item_price(I, B)), B)``:
    every kept dish has at least one bound, so no item that has a dish is
    dropped by the imputation rule; keeping the latest item per pair and
    keeping items of existing dishes commute, since the pair contains the
    dish; and dropping whole-row repeats is subsumed by keeping one row per
    pair, whose tie-break is total.  So items are inner-joined to the
    dishes once and ranked once.
    """
    priced = repair_item_price(I, B, how="inner", distinct=False)
    return repair_keep_latest(priced)


def clean(t: MenuTables) -> MenuTables:
    """The cleaned tables: menu unchanged, kept pages, final items, repaired dishes."""
    s = cleaning_steps(t)
    return MenuTables(t.menu, s.P, cleaned_items(s.I, s.B), s.B)


def step_outputs(s: CleaningSteps) -> list:
    return [s.T, s.P, s.I, s.D, s.B, s.J, s.K, s.F]


def step_inputs(t: MenuTables, s: CleaningSteps) -> list:
    """The table each step removes rows from (its first argument)."""
    return [t.menu_item, t.menu_page, s.T, t.dish, s.D, s.I, s.J, s.K]


def step_counts(t: MenuTables) -> DataFrame:
    """Rows left by each cleaning step, in job order (step_no, step, table_name, row_count)."""
    s = cleaning_steps(t, materialize=True)
    out = None
    for (no, step, table), df in zip(STEPS, step_outputs(s)):
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(no).alias("step_no"), F.lit(step).alias("step"), F.lit(table).alias("table_name"),
            "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def drop_audit(t: MenuTables) -> DataFrame:
    """Every row a cleaning step removes, once per removed row: (step_no, step, table_name, id).

    Per step and id, the rows of the step's input minus the rows of its
    output are listed (``operators.audit.removed_rows``: two partial counts
    per id, then a chunked expansion that spreads a heavily removed id over
    tasks).  Step 1 only changes values and keeps every row, so it is not
    compared.
    """
    s = cleaning_steps(t, materialize=True)
    out = None
    for (no, step, table), before, after in zip(STEPS, step_inputs(t, s), step_outputs(s)):
        if no == 1:
            continue
        removed = audit.removed_rows(before, after, "id").select(
            F.lit(no).alias("step_no"), F.lit(step).alias("step"), F.lit(table).alias("table_name"), "id")
        out = removed if out is None else out.unionByName(removed)
    return out


def _changes(rows: DataFrame, step_no: int, columns: dict[str, str]) -> DataFrame:
    """One row per row and column whose value changed; ``columns`` names for each column the one with its earlier value."""
    _, step, table = STEPS[step_no - 1]

    def change(new: str, old: str):
        time = isinstance(rows.schema[new].dataType, TimestampNTZType)
        number = lambda c: (F.lit(None) if time else F.col(c)).cast("double")
        instant = lambda c: (F.col(c) if time else F.lit(None)).cast("timestamp_ntz")
        return F.when(~F.col(new).eqNullSafe(F.col(old)), F.struct(
            F.lit(new).alias("column_name"), number(old).alias("old_number"), number(new).alias("new_number"),
            instant(old).alias("old_time"), instant(new).alias("new_time")))

    changes = F.array_compact(F.array(*[change(new, old) for new, old in columns.items()]))
    return rows.select(F.lit(step_no).alias("step_no"), F.lit(step).alias("step"), F.lit(table).alias("table_name"), "id",
                       F.explode(changes).alias("change")).select("step_no", "step", "table_name", "id", "change.*")


def change_log(t: MenuTables) -> DataFrame:
    """Every value the cleaning job changes, with the step that changed it and the value before and after.

    Rows that a step removes are not changes.  The earlier values travel with
    the rows through the steps, so nothing is joined to find the changes.
    """
    before = lambda df, *columns: df.withColumns({f"_old_{c}": F.col(c) for c in columns})
    old = lambda *columns: {c: f"_old_{c}" for c in columns}
    years, bounds = ("first_appeared", "last_appeared"), ("lowest_price", "highest_price")
    s = cleaning_steps(t._replace(menu_item=before(parsed_times(t.menu_item), "updated_at"), dish=before(t.dish, *years, *bounds)))
    priced = repair_item_price(before(s.I, "price"), s.B, distinct=False)
    return (_changes(s.T, 1, old("updated_at")).unionAll(_changes(s.D, 4, old(*years)))
            .unionAll(_changes(s.B, 5, old(*bounds))).unionAll(_changes(priced, 6, old("price"))))
