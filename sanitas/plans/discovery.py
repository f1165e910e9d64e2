"""Recover the rules of the menu tables from the data alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.operators import references
from sanitas.sources.tables import MenuTables, read_table

ALL_TABLES = (*MenuTables._fields, "item_edits", "new_dish")


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of all menu tables, edits and new dishes that look like references, with the rows that break them."""
    return references.discover({name: read_table(spark, data_dir, name) for name in ALL_TABLES})
