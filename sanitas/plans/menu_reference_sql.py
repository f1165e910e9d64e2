"""Reference SQL for the menu queries, as an independent statement of their results.

Plain SQL (DuckDB dialect) over views named after the tables: menu,
menu_page, menu_item, dish.  Tests run it on DuckDB and compare with the
Spark queries; it states what each query returns and plays no part in
running them.  Text shared by several statements (NaN as NULL, the lenient
date parse, the cleaning steps) is written once below and composed.
"""

# A price in which NaN means missing.
def _num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# "YYYY-MM-DD HH:MM:SS UTC" audit text as a timestamp.
def _ts(col: str) -> str:
    return f"strptime({col}, '%Y-%m-%d %H:%M:%S UTC')"


# Lenient menu date: ISO date (optionally THH:MM:SS and Z) within 1677-09-22 .. 2262-04-11.
def _date(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    d = (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}}Z?)?') "
         f"THEN try_cast(substr({t}, 1, 10) AS DATE) END")
    return f"CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END"


ITEMS_CLEAN_NAN = f"""
SELECT id, menu_page_id, {_num('price')} AS price, {_num('high_price')} AS high_price, dish_id,
       created_at, updated_at, xpos, ypos FROM menu_item"""

DISHES_CLEAN_NAN = f"""
SELECT id, name, description, first_appeared, last_appeared,
       {_num('lowest_price')} AS lowest_price, {_num('highest_price')} AS highest_price FROM dish"""

MENU_DATES = f"SELECT id AS menu_id, {_date('date')} AS d FROM menu"

# Earliest and latest dated menu per dish id, through item -> page -> menu.
DISH_SPANS = f"""
SELECT i.dish_id, min(m.d) AS earliest_date, max(m.d) AS latest_date
FROM menu_item i JOIN menu_page p ON p.id = i.menu_page_id
JOIN ({MENU_DATES}) m ON m.menu_id = p.menu_id
WHERE m.d IS NOT NULL GROUP BY i.dish_id"""

DISH_DATE_SPAN = f"""
SELECT d.*, s.earliest_date, s.latest_date
FROM ({DISHES_CLEAN_NAN}) d LEFT JOIN ({DISH_SPANS}) s ON s.dish_id = d.id"""


def _checks(menu: str, page: str, item: str, dish: str, parse_times: bool) -> dict:
    """The seven checks over the named relations, each returning offending ids."""
    created = _ts("created_at") if parse_times else "created_at"
    updated = _ts("updated_at") if parse_times else "updated_at"
    spans = f"""
    SELECT i.dish_id, min(m.d) AS earliest_date, max(m.d) AS latest_date
    FROM {item} i JOIN {page} p ON p.id = i.menu_page_id
    JOIN (SELECT id AS menu_id, {_date('date')} AS d FROM {menu}) m ON m.menu_id = p.menu_id
    WHERE m.d IS NOT NULL GROUP BY i.dish_id"""
    return {
        "check_duplicate_keys": f"""
    SELECT i.id FROM {item} i JOIN (SELECT dish_id, menu_page_id FROM {item}
        GROUP BY dish_id, menu_page_id HAVING count(*) > 1) g
      ON i.dish_id IS NOT DISTINCT FROM g.dish_id AND i.menu_page_id IS NOT DISTINCT FROM g.menu_page_id""",
        "check_timestamp_order": f"""
    SELECT id FROM {item} WHERE NOT coalesce({created} <= {updated}, false)""",
        "check_fk_page_menu": f"""
    SELECT p.id FROM {page} p WHERE NOT EXISTS (SELECT 1 FROM {menu} m WHERE m.id = p.menu_id)""",
        "check_fk_item_page": f"""
    SELECT i.id FROM {item} i WHERE NOT EXISTS (SELECT 1 FROM {page} p WHERE p.id = i.menu_page_id)""",
        "check_fk_item_dish": f"""
    SELECT i.id FROM {item} i WHERE NOT EXISTS (SELECT 1 FROM {dish} d WHERE d.id = i.dish_id)""",
        "check_year_span": f"""
    SELECT d.id FROM {dish} d LEFT JOIN ({spans}) s ON s.dish_id = d.id
    WHERE NOT coalesce(d.first_appeared BETWEEN 1800 AND 2024 AND d.last_appeared BETWEEN 1800 AND 2024
                       AND d.first_appeared <= d.last_appeared, false)
       OR NOT coalesce(d.first_appeared = year(s.earliest_date) AND d.last_appeared = year(s.latest_date), false)""",
        "check_price_bounds": f"""
    SELECT i.id FROM {item} i JOIN {dish} d ON d.id = i.dish_id
    WHERE NOT coalesce({_num('d.lowest_price')} <= {_num('i.price')}
                       AND {_num('i.price')} <= {_num('d.highest_price')}, false)""",
    }


RAW_CHECKS = _checks("menu", "menu_page", "menu_item", "dish", parse_times=True)

CHECK_YEAR_RANGE = """
SELECT id FROM dish WHERE NOT coalesce(first_appeared BETWEEN 1800 AND 2024
    AND last_appeared BETWEEN 1800 AND 2024 AND first_appeared <= last_appeared, false)"""

CHECK_YEAR_CONSISTENCY = f"""
SELECT d.id FROM dish d LEFT JOIN ({DISH_SPANS}) s ON s.dish_id = d.id
WHERE NOT coalesce(d.first_appeared = year(s.earliest_date) AND d.last_appeared = year(s.latest_date), false)"""

CHECK_FK_ITEM_MENU_TRANSITIVE = """
SELECT i.id FROM menu_item i JOIN menu_page p ON p.id = i.menu_page_id
WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.id = p.menu_id)"""

CHECK_DUPLICATE_PAGE_NUMBERS = """
SELECT p.id FROM menu_page p
JOIN (SELECT menu_id, page_number FROM menu_page WHERE menu_id IS NOT NULL AND page_number IS NOT NULL
      GROUP BY menu_id, page_number HAVING count(*) > 1) g
  ON g.menu_id = p.menu_id AND g.page_number = p.page_number"""

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS copies FROM {t} GROUP BY id HAVING count(*) > 1"
    for t in ("menu", "menu_page", "menu_item", "dish"))

VIOLATION_IDS_BY_CHECK = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, id FROM ({sql})" for name, sql in RAW_CHECKS.items())


def _report(checks: dict, column: str) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS check_name, count(*) AS {column} FROM ({sql})"
                              for name, sql in checks.items())


VIOLATION_REPORT = _report(RAW_CHECKS, "violations")

COUNT_VIOLATIONS = f"SELECT count(*) AS violations FROM ({RAW_CHECKS['check_fk_item_dish']})"

ITEM_VIOLATION_FLAGS = f"""
SELECT i.id,
       coalesce(g.n > 1, false) AS duplicate_pair,
       NOT coalesce({_ts('i.created_at')} <= {_ts('i.updated_at')}, false) AS bad_time_order,
       p.id IS NULL AS orphan_page,
       d.id IS NULL AS orphan_dish,
       d.id IS NOT NULL AND NOT coalesce({_num('d.lowest_price')} <= {_num('i.price')}
                                         AND {_num('i.price')} <= {_num('d.highest_price')}, false)
         AS price_out_of_bounds
FROM menu_item i
LEFT JOIN (SELECT dish_id, menu_page_id, count(*) AS n FROM menu_item GROUP BY dish_id, menu_page_id) g
  ON i.dish_id IS NOT DISTINCT FROM g.dish_id AND i.menu_page_id IS NOT DISTINCT FROM g.menu_page_id
LEFT JOIN menu_page p ON p.id = i.menu_page_id
LEFT JOIN dish d ON d.id = i.dish_id"""

DISH_VIOLATION_FLAGS = f"""
SELECT d.id, CAST(year(s.earliest_date) AS INTEGER) AS earliest_year,
       CAST(year(s.latest_date) AS INTEGER) AS latest_year,
       NOT coalesce(d.first_appeared BETWEEN 1800 AND 2024 AND d.last_appeared BETWEEN 1800 AND 2024
                    AND d.first_appeared <= d.last_appeared, false) AS bad_range,
       NOT coalesce(d.first_appeared = year(s.earliest_date) AND d.last_appeared = year(s.latest_date), false)
         AS inconsistent
FROM dish d LEFT JOIN ({DISH_SPANS}) s ON s.dish_id = d.id"""

# ------------------------------------------------------------------ the cleaning job, step by step

_ITEM_COLS = "id, menu_page_id, price, high_price, dish_id, created_at, updated_at, xpos, ypos"
_ITEM_COLS_NO_HIGH = "id, menu_page_id, price, dish_id, created_at, updated_at, xpos, ypos"

CLEANING_STEPS = f"""
WITH
raw_items AS (SELECT id, menu_page_id, {_num('price')} AS price, {_num('high_price')} AS high_price, dish_id,
                     {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at, xpos, ypos
              FROM menu_item),
raw_dishes AS ({DISHES_CLEAN_NAN}),
t_items AS (SELECT id, menu_page_id, price, high_price, dish_id, created_at,
                   CASE WHEN coalesce(created_at <= updated_at, false) THEN updated_at ELSE created_at END
                     AS updated_at, xpos, ypos FROM raw_items),
p_pages AS (SELECT * FROM menu_page p WHERE EXISTS (SELECT 1 FROM menu m WHERE m.id = p.menu_id)),
i_items AS (SELECT * FROM t_items i WHERE EXISTS (SELECT 1 FROM p_pages p WHERE p.id = i.menu_page_id)),
spans AS (SELECT i.dish_id, min(m.d) AS earliest_date, max(m.d) AS latest_date
          FROM i_items i JOIN p_pages p ON p.id = i.menu_page_id
          JOIN ({MENU_DATES}) m ON m.menu_id = p.menu_id
          WHERE m.d IS NOT NULL GROUP BY i.dish_id),
d_dishes AS (SELECT DISTINCT d.id, d.name, d.description,
                    CAST(year(s.earliest_date) AS INTEGER) AS first_appeared,
                    CAST(year(s.latest_date) AS INTEGER) AS last_appeared, d.lowest_price, d.highest_price
             FROM raw_dishes d JOIN spans s ON s.dish_id = d.id),
item_prices AS (SELECT dish_id, min(price) AS mn, max(price) AS mx FROM i_items
                WHERE price IS NOT NULL GROUP BY dish_id),
b_dishes AS (SELECT DISTINCT d.id, d.name, d.description, d.first_appeared, d.last_appeared,
                    coalesce(d.lowest_price, ip.mn) AS lowest_price, coalesce(d.highest_price, ip.mx) AS highest_price
             FROM d_dishes d LEFT JOIN item_prices ip ON ip.dish_id = d.id
             WHERE coalesce(d.lowest_price, ip.mn) IS NOT NULL OR coalesce(d.highest_price, ip.mx) IS NOT NULL),
j0 AS (SELECT i.*, b.lowest_price AS bl, b.highest_price AS bh FROM i_items i LEFT JOIN b_dishes b ON b.id = i.dish_id
       WHERE i.price IS NOT NULL OR b.lowest_price IS NOT NULL OR b.highest_price IS NOT NULL),
j1 AS (SELECT *, coalesce(bl, least(price, bh)) AS lo FROM j0),
j2 AS (SELECT *, coalesce(bh, greatest(lo, price)) AS hi FROM j1),
j3 AS (SELECT *, coalesce(price, (lo + hi) / 2) AS p FROM j2),
j_items AS (SELECT DISTINCT id, menu_page_id, CASE WHEN p > hi THEN hi WHEN p < lo THEN lo ELSE p END AS price,
                   dish_id, created_at, updated_at, xpos, ypos FROM j3),
k_items AS (SELECT {_ITEM_COLS_NO_HIGH} FROM (
              SELECT *, row_number() OVER (PARTITION BY dish_id, menu_page_id
                ORDER BY updated_at DESC NULLS FIRST, id DESC, price DESC NULLS LAST,
                         created_at DESC NULLS LAST, xpos DESC, ypos DESC) AS rn FROM j_items) WHERE rn = 1),
f_items AS (SELECT * FROM k_items k WHERE EXISTS (SELECT 1 FROM b_dishes b WHERE b.id = k.dish_id))
"""

CLEAN_ITEMS = CLEANING_STEPS + "SELECT * FROM f_items"
CLEAN_DISHES = CLEANING_STEPS + "SELECT * FROM b_dishes"
CLEAN_PAGES = CLEANING_STEPS + "SELECT * FROM p_pages"

_STEP_TABLES = (  # step_no, step, table_name, input relation, output relation
    (1, "repair_timestamp_order", "menu_item", "menu_item", "t_items"),
    (2, "repair_fk_page_menu", "menu_page", "menu_page", "p_pages"),
    (3, "repair_fk_item_page", "menu_item", "t_items", "i_items"),
    (4, "repair_year_span", "dish", "dish", "d_dishes"),
    (5, "repair_price_bounds", "dish", "d_dishes", "b_dishes"),
    (6, "repair_item_price", "menu_item", "i_items", "j_items"),
    (7, "repair_keep_latest", "menu_item", "j_items", "k_items"),
    (8, "repair_fk_item_dish", "menu_item", "k_items", "f_items"),
)

CLEANING_STEP_COUNTS = CLEANING_STEPS + " UNION ALL ".join(
    f"SELECT {no} AS step_no, '{step}' AS step, '{table}' AS table_name, count(*) AS row_count FROM {out}"
    for no, step, table, _, out in _STEP_TABLES)

CLEANING_DROP_AUDIT = CLEANING_STEPS + " UNION ALL ".join(
    f"SELECT {no} AS step_no, '{step}' AS step, '{table}' AS table_name, id FROM "
    f"(SELECT id FROM {inp} EXCEPT ALL SELECT id FROM {out})"
    for no, step, table, inp, out in _STEP_TABLES)


def _changed(no: int, old: str, new: str, column: str, rows: str) -> str:
    """Changes of one column by one step, over rows with the value before and after."""
    step, table = _STEP_TABLES[no - 1][1:3]
    values = f"CAST({old} AS DOUBLE), CAST({new} AS DOUBLE), CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP)"
    if column == "updated_at":
        values = f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {old}, {new}"
    return (f"SELECT {no}, '{step}', '{table}', a.id, '{column}', {values} FROM {rows} "
            f"WHERE {old} IS DISTINCT FROM {new}")


_CAPPED = "CASE WHEN a.p > a.hi THEN a.hi WHEN a.p < a.lo THEN a.lo ELSE a.p END"
CLEANING_CHANGE_LOG = CLEANING_STEPS + "SELECT * FROM (" + " UNION ALL ".join([
    _changed(1, "a.updated_at", "CASE WHEN coalesce(a.created_at <= a.updated_at, false) THEN a.updated_at ELSE a.created_at END",
             "updated_at", "raw_items a"),
    *[_changed(4, f"a.{c}", f"b.{c}", c, "raw_dishes a JOIN d_dishes b USING (id)") for c in ("first_appeared", "last_appeared")],
    *[_changed(5, f"a.{c}", f"b.{c}", c, "d_dishes a JOIN b_dishes b USING (id)") for c in ("lowest_price", "highest_price")],
    _changed(6, "a.price", _CAPPED, "price", "j3 a")]) + """
) AS c (step_no, step, table_name, id, column_name, old_number, new_number, old_time, new_time)"""

_CLEAN_CHECKS = _checks("menu", "p_pages", "f_items", "b_dishes", parse_times=False)

VIOLATION_REPORT_BEFORE_AFTER = CLEANING_STEPS + f"""
SELECT b.check_name, b.violations_before, a.violations_after
FROM ({_report(RAW_CHECKS, 'violations_before')}) b
JOIN ({_report(_CLEAN_CHECKS, 'violations_after')}) a USING (check_name)"""

# ------------------------------------------------------------------ single repairs on raw tables

REPAIR_TIMESTAMP_ORDER = f"""
SELECT id, menu_page_id, {_num('price')} AS price, {_num('high_price')} AS high_price, dish_id, created_at,
       CASE WHEN coalesce(created_at <= updated_at, false) THEN updated_at ELSE created_at END AS updated_at,
       xpos, ypos
FROM (SELECT * REPLACE ({_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at) FROM menu_item)"""

REPAIR_FK_PAGE_MENU = "SELECT * FROM menu_page p WHERE EXISTS (SELECT 1 FROM menu m WHERE m.id = p.menu_id)"

REPAIR_FK_ITEM_PAGE = f"""
SELECT * FROM ({ITEMS_CLEAN_NAN}) i WHERE EXISTS (SELECT 1 FROM menu_page p WHERE p.id = i.menu_page_id)"""

REPAIR_FK_ITEM_DISH = f"""
SELECT * FROM ({ITEMS_CLEAN_NAN}) i WHERE EXISTS (SELECT 1 FROM dish d WHERE d.id = i.dish_id)"""

REPAIR_YEAR_SPAN = f"""
SELECT DISTINCT d.id, d.name, d.description, CAST(year(s.earliest_date) AS INTEGER) AS first_appeared,
       CAST(year(s.latest_date) AS INTEGER) AS last_appeared, d.lowest_price, d.highest_price
FROM ({DISHES_CLEAN_NAN}) d JOIN ({DISH_SPANS}) s ON s.dish_id = d.id"""

_PRICE_EXTREMES = f"""
SELECT dish_id, min({_num('price')}) AS mn, max({_num('price')}) AS mx FROM menu_item
WHERE dish_id IS NOT NULL GROUP BY dish_id"""

REPAIR_PRICE_BOUNDS = f"""
SELECT DISTINCT d.id, d.name, d.description, d.first_appeared, d.last_appeared,
       coalesce(d.lowest_price, e.mn) AS lowest_price, coalesce(d.highest_price, e.mx) AS highest_price
FROM ({DISHES_CLEAN_NAN}) d LEFT JOIN ({_PRICE_EXTREMES}) e ON e.dish_id = d.id
WHERE coalesce(d.lowest_price, e.mn) IS NOT NULL OR coalesce(d.highest_price, e.mx) IS NOT NULL"""

_COMPLETED = f"""
SELECT *, coalesce(price, (lo + hi) / 2) AS p FROM (
  SELECT *, coalesce(bh, greatest(lo, price)) AS hi FROM (
    SELECT *, coalesce(bl, least(price, bh)) AS lo FROM (
      SELECT i.*, {_num('d.lowest_price')} AS bl, {_num('d.highest_price')} AS bh
      FROM ({ITEMS_CLEAN_NAN}) i LEFT JOIN dish d ON d.id = i.dish_id
      WHERE i.price IS NOT NULL OR {_num('d.lowest_price')} IS NOT NULL
         OR {_num('d.highest_price')} IS NOT NULL)))"""

IMPUTE_PRICE_MIDPOINT = f"SELECT id, lo AS lowest, hi AS highest, p AS price FROM ({_COMPLETED})"

CLAMP_PRICE = f"""
SELECT id, p AS price_before, CASE WHEN p > hi THEN hi WHEN p < lo THEN lo ELSE p END AS price FROM ({_COMPLETED})"""

REPAIR_ITEM_PRICE = f"""
SELECT DISTINCT id, menu_page_id, CASE WHEN p > hi THEN hi WHEN p < lo THEN lo ELSE p END AS price,
       dish_id, created_at, updated_at, xpos, ypos FROM ({_COMPLETED})"""

REPAIR_KEEP_LATEST = f"""
SELECT {_ITEM_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY dish_id, menu_page_id
    ORDER BY {_ts('updated_at')} DESC NULLS FIRST, id DESC, price DESC NULLS LAST, high_price DESC NULLS LAST,
             created_at DESC NULLS LAST, xpos DESC, ypos DESC) AS rn
  FROM ({ITEMS_CLEAN_NAN})) WHERE rn = 1"""

WINDOW_LAST_PER_KEY = f"""
SELECT {_ITEM_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY {_ts('updated_at')} DESC NULLS FIRST, menu_page_id DESC NULLS LAST, price DESC NULLS LAST,
             high_price DESC NULLS LAST, dish_id DESC NULLS LAST, created_at DESC NULLS LAST,
             xpos DESC, ypos DESC) AS rn
  FROM ({ITEMS_CLEAN_NAN})) WHERE rn = 1"""

# ------------------------------------------------------------------ building blocks

NORMALIZE_MISSING_VALUES = ITEMS_CLEAN_NAN
CSV_WRITE_DATASET = ITEMS_CLEAN_NAN
PROJECT_COLUMNS = f"SELECT id, dish_id, menu_page_id, {_num('price')} AS price FROM menu_item"
DROP_COLUMN = f"SELECT id, menu_page_id, {_num('price')} AS price, dish_id, created_at, updated_at, xpos, ypos FROM menu_item"
RENAME_COLUMNS = ("SELECT id AS menu_id, name, event, venue, place, physical_description, notes, call_number, "
                  "date AS menu_date, currency, status FROM menu")
FILTER_TWO_VALUED = f"SELECT * FROM ({DISHES_CLEAN_NAN}) WHERE NOT coalesce(first_appeared <= last_appeared, false)"
FILTER_BETWEEN = f"SELECT * FROM ({ITEMS_CLEAN_NAN}) WHERE price BETWEEN 0.25 AND 2.0"
FILTER_NULLS = f"SELECT * FROM ({ITEMS_CLEAN_NAN}) WHERE price IS NOT NULL OR high_price IS NOT NULL"
CONDITIONAL_UPDATE = f"""
SELECT id, name, description, first_appeared,
       CASE WHEN first_appeared > last_appeared THEN first_appeared ELSE last_appeared END AS last_appeared,
       lowest_price, highest_price FROM ({DISHES_CLEAN_NAN})"""
JOIN_INNER = """
SELECT i.id, i.dish_id, p.menu_id, m.date FROM menu_item i
JOIN menu_page p ON p.id = i.menu_page_id JOIN menu m ON m.id = p.menu_id"""
JOIN_LEFT = f"""
SELECT i.id, i.dish_id, {_num('i.price')} AS price, {_num('d.lowest_price')} AS lowest_price,
       {_num('d.highest_price')} AS highest_price
FROM menu_item i LEFT JOIN dish d ON d.id = i.dish_id"""
JOIN_SEMI = "SELECT * FROM menu_page p WHERE EXISTS (SELECT 1 FROM menu_item i WHERE i.menu_page_id = p.id)"
JOIN_ANTI = f"SELECT * FROM ({DISHES_CLEAN_NAN}) d WHERE NOT EXISTS (SELECT 1 FROM menu_item i WHERE i.dish_id = d.id)"
GROUP_MIN_MAX = f"""
SELECT dish_id, min({_num('price')}) AS min_price, max({_num('price')}) AS max_price
FROM menu_item WHERE dish_id IS NOT NULL GROUP BY dish_id"""
DISTINCT_ROWS = f"SELECT DISTINCT * FROM ({ITEMS_CLEAN_NAN})"
WINDOW_GROUP_EXTREMES = f"""
SELECT id, dish_id, {_num('price')} AS price,
       CASE WHEN dish_id IS NOT NULL THEN min({_num('price')}) OVER (PARTITION BY dish_id) END AS dish_min_price,
       CASE WHEN dish_id IS NOT NULL THEN max({_num('price')}) OVER (PARTITION BY dish_id) END AS dish_max_price
FROM menu_item"""
WINDOW_FLAG_DUPLICATES = """
SELECT id, dish_id, menu_page_id, count(*) OVER (PARTITION BY dish_id, menu_page_id) > 1 AS is_duplicate
FROM menu_item"""
SORT_NULLS_LAST = f"""
SELECT id, updated_at, row_number() OVER (ORDER BY {_ts('updated_at')} ASC NULLS LAST, id ASC) AS pos
FROM menu_item"""
UNION_DISTINCT_IDS = (f"SELECT id FROM ({RAW_CHECKS['check_fk_item_page']}) UNION "
                      f"SELECT id FROM ({RAW_CHECKS['check_fk_item_dish']})")

# ------------------------------------------------------------------ scalar functions

PARSE_TIMESTAMP_STRICT = f"SELECT id, {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at FROM menu_item"
PARSE_DATE_LENIENT = f"SELECT id, {_date('date')} AS menu_date FROM menu"
EXTRACT_YEAR = f"SELECT id, CAST(year({_date('date')}) AS INTEGER) AS menu_year FROM menu"
DISH_PRICE_HISTORY = CLEANING_STEPS + f"""
SELECT i.dish_id, d.name AS dish_name, y.menu_year, m.currency, count(*) AS items, min(i.price) AS lowest_price,
       avg(i.price) AS average_price, max(i.price) AS highest_price
FROM f_items i JOIN p_pages p ON i.menu_page_id = p.id JOIN menu m ON p.menu_id = m.id
JOIN ({EXTRACT_YEAR}) y ON y.id = m.id JOIN b_dishes d ON i.dish_id = d.id
WHERE y.menu_year IS NOT NULL GROUP BY ALL"""
CAST_INT_LENIENT = """
SELECT id, CASE WHEN regexp_full_match(regexp_replace(image_id, '^\\s+|\\s+$', '', 'g'), '[+-]?\\d+(\\.0*)?')
  THEN try_cast(regexp_extract(regexp_replace(image_id, '^\\s+|\\s+$', '', 'g'), '^([+-]?\\d+)', 1) AS BIGINT)
  END AS image_number FROM menu_page"""
CAST_STRICT = """
SELECT id, CAST(first_appeared AS BIGINT) AS first_appeared, CAST(last_appeared AS BIGINT) AS last_appeared,
       CAST(lowest_price AS DOUBLE) AS lowest_price, CAST(highest_price AS DOUBLE) AS highest_price FROM dish"""
FILL_FROM_COLUMN = """
SELECT id, coalesce(first_appeared, last_appeared) AS first_appeared,
       coalesce(last_appeared, first_appeared) AS last_appeared FROM dish"""
ROW_MIN_MAX = f"""
SELECT id, least({_num('lowest_price')}, {_num('highest_price')}) AS low_bound,
       greatest({_num('lowest_price')}, {_num('highest_price')}) AS high_bound FROM dish"""
ROW_MEAN = f"""
SELECT id, coalesce(({_num('lowest_price')} + {_num('highest_price')}) / 2, {_num('lowest_price')},
                    {_num('highest_price')}) AS mid_price FROM dish"""
