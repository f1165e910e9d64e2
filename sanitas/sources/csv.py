"""CSV source and sink for the menu tables.

The tables are often exchanged as CSV exports written by spreadsheet-style
tools: a header line, sometimes an unnamed first column holding a row number,
quoted fields with doubled quotes and line breaks, integer columns with
missing values written as floats ("12.0"), and a family of words that stand
for a missing value.  The reader accepts all of that and returns the
declared schema; the sink writes files any standard CSV reader reads back.

Quoted line breaks make a CSV file unsplittable, so each file is read by one
task: the sink therefore writes one part file per partition, and a folder
of many parts reads in parallel.  Large single files without such line breaks
can be split with ``multi_line=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructType, TimestampNTZType,
                               TimestampType)

from sanitas.functions.parsing import parse_utc_timestamp, strip_space, utc_wall_clock
from sanitas.functions.values import nan_to_null
from sanitas.sources.versions import current_folder, new_version

# Field values read as missing (the defaults of common dataframe CSV readers); case matters.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Header names a row-number column may carry once read: empty, or the reader's default name.
INDEX_COLUMN_NAMES = ("", "_c0", "Unnamed: 0")

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def _exact_integer(text, target: str, name: str):
    """Integer text (optionally with an all-zero fraction) as ``target``; other present text fails."""
    whole = F.regexp_extract(strip_space(text), r"^([+-]?\d+)(\.0*)?$", 1)
    value = F.when(whole != "", whole.try_cast(target))
    return (F.when(text.isNotNull() & value.isNull(),
                   F.raise_error(F.concat(F.lit(f"not an integer in column {name}: "), text)))
            .otherwise(value))


def _exact_double(text, name: str):
    value = strip_space(text).try_cast("double")
    return (F.when(text.isNotNull() & value.isNull(),
                   F.raise_error(F.concat(F.lit(f"not a number in column {name}: "), text)))
            .otherwise(value))


def _typed(text, name: str, dtype):
    if isinstance(dtype, LongType):
        return _exact_integer(text, "bigint", name)
    if isinstance(dtype, IntegerType):
        return _exact_integer(text, "int", name)
    if isinstance(dtype, DoubleType):
        return _exact_double(text, name)
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, TimestampNTZType):
        return parse_utc_timestamp(text)
    return text.cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True,
                   optional: tuple[str, ...] = ()) -> DataFrame:
    """Read one CSV file or folder into ``schema``.

    Every field is read as text first; an unnamed row-number column is
    dropped, empty fields and ``NULL_TOKENS`` become NULL, and each column is
    converted to its declared type.  Integer columns accept "12.0"; a present
    value that does not convert fails the job.  Columns the schema does not
    declare are kept as text, absent ``optional`` ones are NULL.
    """
    raw = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).option("inferSchema", "false").csv(path)
    keep = [c for c in raw.columns if c not in INDEX_COLUMN_NAMES]
    declared = {f.name: f.dataType for f in schema.fields}
    missing = [f.name for f in schema.fields if f.name not in (*keep, *optional)]
    if missing:
        raise ValueError(f"{path}: columns {missing} are missing from the header")
    cols = []
    for name in keep:
        text = F.when(~F.col(f"`{name}`").isin(*NULL_TOKENS), F.col(f"`{name}`"))
        cols.append(_typed(text, name, declared.get(name, StringType())).alias(name))
    absent = [F.lit(None).cast(declared[name]).alias(name) for name in optional if name not in keep]
    return raw.select(*cols, *absent)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of CSV parts with a header.

    NULL and NaN are written as empty fields, doubles in their shortest
    round-trip form, and fields holding a comma, quote or line break are
    quoted with the quote doubled.  Surrounding spaces are kept.  Times are
    written as "YYYY-MM-DD HH:MM:SS UTC".  No row-number column is written.
    """
    doubles = {f.name: nan_to_null(f.name) for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    walls = {f.name: F.col(f.name) if isinstance(f.dataType, TimestampNTZType) else utc_wall_clock(f.name)
             for f in df.schema.fields if isinstance(f.dataType, (TimestampNTZType, TimestampType))}
    times = {name: F.concat(wall.cast("string"), F.lit(" UTC")) for name, wall in walls.items()}
    (df.withColumns(doubles | times).write.options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").csv(path))


def csv_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.csv"


def read_csv_tables(spark: SparkSession, folder: str, schemas: dict) -> dict:
    """Read ``<name>.csv`` for every table in ``schemas`` from the newest version of ``folder``."""
    folder = current_folder(spark, folder)
    return {name: read_csv_table(spark, csv_path(folder, name), schema) for name, schema in schemas.items()}


def write_csv_tables(tables: dict, folder: str) -> None:
    """Write every table to its own ``<name>.csv`` folder, in a new version of ``folder``.

    Written again, also after a stop, they replace the earlier tables for ``read_csv_tables``.
    """
    with new_version(next(iter(tables.values())).sparkSession, folder) as version:
        for name, df in tables.items():
            write_csv_table(df, csv_path(version, name))
