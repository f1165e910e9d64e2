"""Names in a form in which spellings that differ only in case, spacing or accents are equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def plain_name(name: str | None) -> str | None:
    """``name`` in lower case, without accents, with single spaces between words and none around them.

    Accents are the combining marks left after canonical decomposition, so a
    letter such as "ø", which does not decompose, stays.
    """
    if name is None:
        return None
    if not name.isascii():
        name = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return " ".join(name.lower().split())


@F.pandas_udf(StringType())
def match_name(names: pd.Series) -> pd.Series:
    """``plain_name`` as a column; Spark has no function that decomposes characters."""
    return names.map(plain_name)
