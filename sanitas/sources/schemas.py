"""Declared schemas of the restaurant-menu tables and the item change feed.

Reading with a declared schema keeps the job from inferring types per file:
a column that happens to be all NULL in one delivery still has its type.
Audit times of items arrive as text and are parsed by the cleaning job.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MENU = _schema(("id", LongType()), ("name", StringType()), ("event", StringType()),
               ("venue", StringType()), ("place", StringType()),
               ("physical_description", StringType()), ("notes", StringType()),
               ("call_number", StringType()), ("date", StringType()),
               ("currency", StringType()), ("status", StringType()))

MENU_PAGE = _schema(("id", LongType()), ("menu_id", LongType()), ("page_number", IntegerType()),
                    ("image_id", StringType()), ("full_height", IntegerType()),
                    ("full_width", IntegerType()), ("uuid", StringType()))

MENU_ITEM = _schema(("id", LongType()), ("menu_page_id", LongType()), ("price", DoubleType()),
                    ("high_price", DoubleType()), ("dish_id", LongType()),
                    ("created_at", StringType()), ("updated_at", StringType()),
                    ("xpos", DoubleType()), ("ypos", DoubleType()))

DISH = _schema(("id", LongType()), ("name", StringType()), ("description", StringType()),
               ("first_appeared", IntegerType()), ("last_appeared", IntegerType()),
               ("lowest_price", DoubleType()), ("highest_price", DoubleType()))

ITEM_EDITS = _schema(("edit_id", LongType()), ("item_id", LongType()), ("op", StringType()),
                     ("menu_page_id", LongType()), ("dish_id", LongType()),
                     ("price", DoubleType()), ("high_price", DoubleType()),
                     ("editor", StringType()), ("event_time", TimestampType()),
                     ("received_at", TimestampType()))

# Dishes entered since, with the columns of the dish table.
NEW_DISH = DISH

MENU_TABLES = {"menu": MENU, "menu_page": MENU_PAGE, "menu_item": MENU_ITEM, "dish": DISH}

# Price columns in which NaN means a missing value.
PRICE_COLUMNS = {"menu_item": ("price", "high_price"),
                 "dish": ("lowest_price", "highest_price"),
                 "new_dish": ("lowest_price", "highest_price"),
                 "item_edits": ("price", "high_price")}

# Columns that cleaned items no longer have.
OPTIONAL_COLUMNS = {"menu_item": ("high_price",)}

# Customary names of the four tables as CSV files.
CSV_FILES = {"menu": "Menu.csv", "menu_page": "MenuPage.csv", "menu_item": "MenuItem.csv", "dish": "Dish.csv"}
