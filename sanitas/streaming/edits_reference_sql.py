"""Reference SQL for the edit-feed jobs, stating their final results over the whole feed.

DuckDB dialect over views named item_edits, menu_item, menu_page and dish.
Tests compare the streaming jobs with these after the stream has caught up.
"""

from sanitas.plans.menu_reference_sql import CLEANING_STEPS, WINDOW_LAST_PER_KEY

_EDITS = ("SELECT DISTINCT edit_id, item_id, op, menu_page_id, dish_id, "
          "CASE WHEN isnan(price) THEN NULL ELSE price END AS price, "
          "CASE WHEN isnan(high_price) THEN NULL ELSE high_price END AS high_price, "
          "editor, event_time, received_at FROM item_edits")

STREAM_EDIT_DEDUP = _EDITS

STREAM_ORPHAN_EDITS = f"""
SELECT * FROM (
  SELECT e.edit_id, e.item_id,
         NOT EXISTS (SELECT 1 FROM menu_page p WHERE p.id = e.menu_page_id) AS missing_page,
         NOT EXISTS (SELECT 1 FROM dish d WHERE d.id = e.dish_id) AS missing_dish
  FROM ({_EDITS}) e WHERE e.op IN ('insert', 'update'))
WHERE missing_page OR missing_dish"""

STREAM_EDIT_PRICE_VIOLATIONS = f"""
SELECT e.edit_id, e.item_id, e.dish_id, e.price
FROM ({_EDITS}) e JOIN dish d ON d.id = e.dish_id
WHERE e.op IN ('insert', 'update')
  AND NOT coalesce(CASE WHEN isnan(d.lowest_price) THEN NULL ELSE d.lowest_price END <= e.price
                   AND e.price <= CASE WHEN isnan(d.highest_price) THEN NULL ELSE d.highest_price END, false)"""

STREAM_DAILY_EDIT_COUNTS = f"""
WITH e AS ({_EDITS}),
arrivals AS (SELECT received_at, max(event_time) AS top FROM e GROUP BY received_at),
prior AS (SELECT received_at,
                 max(top) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM arrivals)
SELECT CAST(timezone('UTC', e.event_time) AS DATE) AS day, e.op, count(DISTINCT e.edit_id) AS edits
FROM e JOIN prior USING (received_at)
WHERE prior.before IS NULL OR e.event_time >= prior.before - INTERVAL 48 HOUR
GROUP BY 1, 2"""

UPSERT_ITEM_EDITS = f"""
WITH base AS (
  SELECT * REPLACE (strptime(created_at, '%Y-%m-%d %H:%M:%S UTC') AS created_at,
                    strptime(updated_at, '%Y-%m-%d %H:%M:%S UTC') AS updated_at)
  FROM ({WINDOW_LAST_PER_KEY})),
e AS ({_EDITS}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY event_time DESC, edit_id DESC) AS rn
                        FROM e) WHERE rn = 1),
first AS (SELECT item_id, min(event_time) AS first_time FROM e GROUP BY item_id)
SELECT coalesce(b.id, l.item_id) AS id,
       CASE WHEN l.item_id IS NULL THEN b.menu_page_id ELSE l.menu_page_id END AS menu_page_id,
       CASE WHEN l.item_id IS NULL THEN b.price ELSE l.price END AS price,
       CASE WHEN l.item_id IS NULL THEN b.high_price ELSE l.high_price END AS high_price,
       CASE WHEN l.item_id IS NULL THEN b.dish_id ELSE l.dish_id END AS dish_id,
       CASE WHEN b.id IS NOT NULL THEN b.created_at ELSE timezone('UTC', f.first_time) END AS created_at,
       CASE WHEN l.item_id IS NULL THEN b.updated_at ELSE timezone('UTC', l.event_time) END AS updated_at,
       b.xpos, b.ypos
FROM base b FULL OUTER JOIN last l ON l.item_id = b.id
LEFT JOIN first f ON f.item_id = coalesce(b.id, l.item_id)
WHERE l.op IS DISTINCT FROM 'delete'"""

# The cleaning job over the merged items, whose audit times are parsed already.
_RAW_ITEMS = CLEANING_STEPS[CLEANING_STEPS.index("raw_items AS"):CLEANING_STEPS.index("raw_dishes AS")]
CLEAN_AFTER_EDITS = CLEANING_STEPS.replace(_RAW_ITEMS, f"raw_items AS ({UPSERT_ITEM_EDITS}),\n") + "SELECT * FROM f_items"
