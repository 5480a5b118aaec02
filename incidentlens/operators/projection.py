"""Typed projection by header name, and equality filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.columns import INTEGRAL_TYPES, whole_number


class MissingColumnError(ValueError):
    """A mapped source header is absent from the input."""


def project_typed(df: DataFrame, mapping: Mapping[str, str],
                  types: Mapping[str, str]) -> DataFrame:
    """Select source fields by name, rename them and cast them to fixed types.

    ``mapping`` maps each output name to a source header; ``types`` gives the
    output type of each name.  Fields are found by header, never by position,
    and every other source field is dropped, so a columnar scan reads only the
    mapped fields.  A missing header raises ``MissingColumnError`` naming it.

    Text passes through unchanged, but empty text is NULL.  Integral outputs follow the whole-number
    rule (two decimals, then truncation), so ``"3.0"`` or ``3.0`` gives 3 and
    junk gives NULL.  Numbers already of the output type are not cast at all,
    which keeps filters on them pushed down to the scan.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [src for src in mapping.values() if src not in present]
    if missing:
        raise MissingColumnError(
            "missing mapped header(s): " + ", ".join(sorted(set(missing))))
    cols = []
    for name, src in mapping.items():
        dtype = types[name]
        source_type = present[src]
        if dtype == "string":
            expr = F.nullif(F.col(src).cast(dtype), F.lit(""))
        elif source_type == dtype:
            expr = F.col(src)
        elif dtype in INTEGRAL_TYPES:
            expr = whole_number(src, dtype)
        else:
            expr = F.col(src).try_cast(dtype)
        cols.append(expr.alias(name))
    return df.select(*cols)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows whose columns equal all the given values, exactly.

    Comparison is case-, space- and Unicode-form-sensitive; a NULL never
    matches.  The literal stays a plain equality so it reaches the scan.
    """
    for column, value in values.items():
        df = df.where(F.col(column) == F.lit(value))
    return df
