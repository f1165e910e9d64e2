"""Reading and writing the menu tables in a folder of Parquet or CSV files.

Each table is one Parquet file (or folder of part files) named after the
table, or a CSV file whose name the caller gives.  Reads use the declared schemas so that Catalyst prunes columns and
pushes filters into the scan, and turn NaN prices into NULL, since NaN means
a missing price and Spark would otherwise sort it above every number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sanitas.functions.values import nan_to_null
from sanitas.sources import schemas
from sanitas.sources.csv import read_csv_table, write_csv_table
from sanitas.sources.versions import current_folder


class MenuTables(NamedTuple):
    """The four related tables: menu 1-< menu_page 1-< menu_item >-1 dish."""

    menu: DataFrame
    menu_page: DataFrame
    menu_item: DataFrame
    dish: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def normalize_missing(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in the given columns, leaving everything else as it is."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present}) if present else df


def _with_stored_times(spark: SparkSession, schema: StructType, path: str) -> StructType:
    """``schema`` with audit times as they are stored: text, or parsed by an earlier job."""
    kept = {f.name: f for f in spark.read.parquet(path).schema if isinstance(f.dataType, (TimestampType, TimestampNTZType))}
    return StructType([StructField(f.name, kept[f.name].dataType) if f.name in kept else f for f in schema])


def read_table(spark: SparkSession, folder: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read one table with its declared schema; NaN prices become NULL unless told otherwise.

    Of a folder that a job writes again and again, the newest version is read.
    """
    return _read_table(spark, current_folder(spark, folder), name, nan_as_null)


def _read_table(spark: SparkSession, folder: str, name: str, nan_as_null: bool) -> DataFrame:
    declared = schemas.MENU_TABLES | {"item_edits": schemas.ITEM_EDITS, "new_dish": schemas.NEW_DISH}
    schema, path = declared[name], table_path(folder, name)
    if name == "menu_item":
        schema = _with_stored_times(spark, schema, path)
    df = spark.read.schema(schema).parquet(path)
    if nan_as_null:
        df = normalize_missing(df, schemas.PRICE_COLUMNS.get(name, ()))
    return df


def read_menu_tables(spark: SparkSession, folder: str, nan_as_null: bool = True,
                     csv_files: dict[str, str] | None = None) -> MenuTables:
    """Read menu, menu_page, menu_item and dish from ``folder``: Parquet, or the CSV files that ``csv_files`` names.

    Cleaned tables can be read as well: audit times may be parsed already, and
    an absent high_price is NULL.  All four come from the same version of the folder.
    """
    folder = current_folder(spark, folder)
    if csv_files is None:
        return MenuTables(*(_read_table(spark, folder, name, nan_as_null) for name in MenuTables._fields))
    return MenuTables(*(read_csv_table(spark, f"{folder.rstrip('/')}/{csv_files[name]}", schemas.MENU_TABLES[name],
                                       optional=schemas.OPTIONAL_COLUMNS.get(name, ())) for name in MenuTables._fields))


def write_table(df: DataFrame, folder: str, name: str, csv_files: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a new table of ``folder`` and read it back; fails if the table exists."""
    spark = df.sparkSession
    if csv_files is None:
        path = table_path(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    path = f"{folder.rstrip('/')}/{csv_files[name]}"
    write_csv_table(df, path)
    return read_csv_table(spark, path, df.schema)
