"""Readers for the attack export and its companion tables.

The export arrives either as the released delimited text file (read with
``csv_scan``) or as a typed columnar copy of it (Parquet).  Both are turned
into canonical incident records by ``load_attack_records``, which selects the
needed fields by header name, so a 100-field file costs only the columns a
study uses.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from incidentlens.operators.projection import filter_equals, project_typed
from incidentlens.schema import (
    ATTACKS,
    CANONICAL_TYPES,
    COUNTRIES,
    EXPORT_FIELD_TYPES,
    EXPORT_MAPPING,
    FULL_MAPPING,
    FULL_TYPES,
    UPDATES,
)
from incidentlens.sources.sink import first_lines


def csv_scan(spark: SparkSession, path: str, encoding: str = "UTF-8",
             multiline: bool = True) -> DataFrame:
    """Read a delimited export as text columns named by its header row.

    Quoted fields may hold commas, doubled quotes and newlines.  Every column
    is read as a string (no inference, no positional schema): the typed
    projection later picks fields by name.  Empty fields, quoted or not, are
    NULL.  Files of a folder may order their columns differently or lack some:
    they are joined by name.  ``multiline`` must stay on for exports whose text fields hold line
    breaks; it makes each file one split, so a large export should be stored
    as many files (or converted once to Parquet) to be read in parallel.
    Latin-1 exports are read with ``encoding="ISO-8859-1"``.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
    )
    headers: dict[str, list[str]] = {}
    for file, line in first_lines(
            spark, list(map(unquote, reader.csv(path).inputFiles())), encoding).items():
        headers.setdefault(line, []).append(file)
    if len(headers) < 2:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [reader.csv(files) for _, files in sorted(headers.items())])


def table_path(source_dir: str, name: str) -> str:
    """Location of one table of a source folder."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A typed table of a source folder (``attacks``, ``attack_updates``, ``countries``)."""
    return spark.read.parquet(table_path(source_dir, name))


def read_attacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw attack export, every field as released."""
    return read_table(spark, source_dir, ATTACKS)


def read_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """A later release's change extract (upserts with full images, and deletes)."""
    return read_table(spark, source_dir, UPDATES)


def read_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country reference: code, canonical name, ISO code, region."""
    return read_table(spark, source_dir, COUNTRIES)


def load_attack_records(export: DataFrame, mapping: Mapping[str, str] | None = None,
                        types: Mapping[str, str] | None = None) -> DataFrame:
    """Typed canonical incident records from the raw export.

    One output row per input row: nothing is dropped, de-duplicated or
    trimmed.  ``mapping`` maps canonical names to export headers (default:
    the nine canonical incident columns); a mapped header that is missing
    raises an error naming it.
    """
    mapping = dict(EXPORT_MAPPING if mapping is None else mapping)
    if types is None:
        types = {name: FULL_TYPES.get(name, CANONICAL_TYPES.get(name, "string"))
                 for name in mapping}
    return project_typed(export, mapping, types)


def read_incidents(spark: SparkSession, source_dir: str, wide: bool = False,
                   **values: str | None) -> DataFrame:
    """Canonical incident records of a source folder.

    ``values`` keeps only records whose columns equal them, such as one country;
    the comparison reaches the scan, which then skips most of the file.  None
    keeps all.

    ``wide`` adds the further fields the extended studies use (month, attack
    type, coordinates, co-perpetrator, entry time, ...).  Unused columns cost
    nothing: the projection is pruned down to the scan.
    """
    mapping = FULL_MAPPING if wide else EXPORT_MAPPING
    wanted = {mapping[name]: value for name, value in values.items() if value is not None}
    return load_attack_records(filter_equals(read_attacks(spark, source_dir), **wanted), mapping)


def convert_export(spark: SparkSession, csv_path: str, output: str, encoding: str = "UTF-8",
                   partitions: int | None = None) -> DataFrame:
    """Convert the delimited export once into a typed Parquet table.

    Every header becomes a column; known numeric and time fields are typed
    by name (whole-number rule for integers, NULL for junk), all others stay
    text.  A multi-line CSV file is read by one task per file, so
    ``partitions`` can spread the write of a single huge file over the
    cluster (a round-robin shuffle); an export split into many files needs
    none.  Returns the written table.
    """
    raw = csv_scan(spark, csv_path, encoding=encoding)
    types = {c: EXPORT_FIELD_TYPES.get(c, "string") for c in raw.columns}
    typed = project_typed(raw, {c: c for c in raw.columns}, types)
    if partitions:
        typed = typed.repartition(partitions)
    typed.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


LOAD_ATTACK_RECORDS_SQL = """
SELECT eventid AS incident_id, iyear AS year, country_txt AS country, city,
       gname AS group_name, weaptype1_txt AS weapon_type, targtype1_txt AS target_type,
       CAST(trunc(round(nkill, 2)) AS BIGINT) AS killed,
       CAST(trunc(round(nwound, 2)) AS BIGINT) AS wounded
FROM attacks
"""
