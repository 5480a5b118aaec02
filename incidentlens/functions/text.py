"""Text keys for comparing place names across spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def squeeze_spaces(c: Column) -> Column:
    """Strip surrounding white space (Unicode's, such as a non-breaking space,
    too) and collapse inner runs to one space; an empty result is NULL."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    cleaned = F.regexp_replace(stripped, r"(?U)\s+", " ")
    return F.when(cleaned != "", cleaned)


@pandas_udf(StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """NFC form, then lower case by Unicode's default mapping (not the JVM's
    locale, which would change dotted and dotless i in some locales).

    Spark has no built-in Unicode normalization, so this is the one step done
    in Python; callers apply it to distinct names, not to every record.
    """
    return names.map(
        lambda s: unicodedata.normalize("NFC", s).lower() if isinstance(s, str) else None)


def place_key(c: str | Column) -> Column:
    """A comparable key for a place name: NFC, trimmed, single-spaced, lower-case.

    Case, surrounding or repeated spaces and composed versus decomposed
    accents do not change the key; NULL or blank names give NULL.  Spacing
    is fixed on the JVM side first; one Arrow-batched call then does the
    Unicode steps.
    """
    col = F.col(c) if isinstance(c, str) else c
    return nfc_lower(squeeze_spaces(col))
