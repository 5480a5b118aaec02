"""Merging a later release's changes into the current records.

A change row is either an ``upsert`` carrying a full new record image or a
``delete``.  Per eventid the change with the greatest ``changed_at`` wins; at
equal ``changed_at`` a delete beats an upsert, and exact repeats count once.
Remaining ties (distinct versions or images at the same time) go to the
greatest record, comparing ``KEY_FIELDS`` first and then the other columns, so
results never depend on row order, and a merge of the key fields alone agrees
with a merge of whole records.

Both the base records and the winning changes are single aggregations keyed
by eventid (``max`` over a struct, partially aggregated before the shuffle),
so the full outer join between them is on two sides already hash-partitioned
by eventid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by
from incidentlens.schema import EXPORT_COLUMNS

UPSERT, DELETE = "upsert", "delete"

# What most readers want of a record, in the order that breaks ties.
KEY_FIELDS = ("iyear", "gname", "nkill", "nwound", "country_txt", "city")
_META = ("eventid", "change_type", "changed_at", "release_year")


def _tie_order(columns) -> list[str]:
    return [c for c in KEY_FIELDS if c in columns] + [c for c in columns if c not in KEY_FIELDS]


def key_fields(attacks: DataFrame, fields=KEY_FIELDS) -> DataFrame:
    """The columns of an export that merging these fields needs."""
    return attacks.select("eventid", "entered_at", *fields)


def changed_key_fields(updates: DataFrame, fields=KEY_FIELDS) -> DataFrame:
    """The columns of release changes that merging these fields needs."""
    return updates.select(*_META, *fields)


def latest_records(attacks: DataFrame) -> DataFrame:
    """Per eventid, the export row with the greatest ``entered_at``."""
    cols = _tie_order([c for c in attacks.columns if c != "eventid"])
    latest = F.max(F.struct(F.col("entered_at").alias("_at"), *[F.col(c) for c in cols]))
    return attacks.groupBy("eventid").agg(latest.alias("_r")).select(
        "eventid", *[F.col(f"_r.{c}").alias(c) for c in attacks.columns if c != "eventid"])


def winning_changes(updates: DataFrame) -> DataFrame:
    """Per eventid, the change that decides its final state.

    Output: ``eventid, changed_at, is_delete, release_year`` and the record
    image columns.  Rows whose ``change_type`` is neither upsert nor delete
    are ignored.
    """
    image = _tie_order([c for c in updates.columns if c not in _META])
    valid = updates.where(F.col("change_type").isin(UPSERT, DELETE))
    rank = F.struct(
        F.col("changed_at").alias("changed_at"),
        (F.col("change_type") == DELETE).alias("is_delete"),
        F.col("release_year").alias("release_year"),
        *[F.col(c) for c in image],
    )
    return valid.groupBy("eventid").agg(F.max(rank).alias("_w")).select(
        "eventid", "_w.*")


TRACKED = ("last_changed_at", "last_release")


def merge_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning changes to base records: delete, replace, insert or keep.

    Output: every base column plus ``last_changed_at`` and ``last_release``
    (NULL for records no change touched).  An upserted record takes
    ``entered_at`` from the change time when the image carries none.

    A base that is itself a merge result carries ``last_changed_at``; a change
    then applies only if it is newer than the one already merged (at equal
    time a delete beats an upsert).
    """
    cols = [c for c in base.columns if c != "eventid" and c not in TRACKED]
    image_cols = set(winners.columns)
    b, w = base.alias("b"), winners.alias("w")
    joined = b.join(w, F.col("b.eventid") == F.col("w.eventid"), "full_outer")

    def base_col(name: str, dtype: str):
        return F.col(f"b.{name}") if name in base.columns else F.lit(None).cast(dtype)

    merged_at = base_col("last_changed_at", "timestamp_ntz")
    newer = (F.col("w.changed_at") > merged_at) | (
        (F.col("w.changed_at") == merged_at) & F.col("w.is_delete"))
    applies = F.col("w.eventid").isNotNull() & (merged_at.isNull() | newer)

    def pick(c: str):
        if c in image_cols:
            new = F.col(f"w.{c}")
        elif c == "entered_at":
            new = F.col("w.changed_at")
        else:
            new = F.lit(None)
        return F.when(applies, new).otherwise(F.col(f"b.{c}")).cast(
            base.schema[c].dataType).alias(c)

    return joined.where(~(applies & F.col("w.is_delete"))).select(
        F.coalesce(F.col("w.eventid"), F.col("b.eventid")).alias("eventid"),
        *[pick(c) for c in cols],
        F.when(applies, F.col("w.changed_at")).otherwise(merged_at)
        .cast("timestamp_ntz").alias("last_changed_at"),
        F.when(applies, F.col("w.release_year")).otherwise(base_col("last_release", "int"))
        .cast("int").alias("last_release"),
    )


def apply_release_updates(attacks: DataFrame, updates: DataFrame) -> DataFrame:
    """One up-to-date record per surviving eventid, with the release that set it."""
    return merge_changes(latest_records(attacks), winning_changes(updates))


def release_update_summary(merged: DataFrame) -> DataFrame:
    """The merged records' key fields, ordered by eventid."""
    return sort_by(
        merged.select("eventid", "iyear", "country_txt", "city", "gname", "nkill", "nwound",
                      "last_release"),
        ["eventid"])


# Tie-breaks of the statements below, equal to the struct order the merge
# uses: among versions with the same time, the greatest record wins (NULL
# lowest), so the kept record is fully determined.
BASE_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _tie_order(EXPORT_COLUMNS)
                           if c != "eventid")
CHANGE_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _tie_order(EXPORT_COLUMNS)
                             if c not in ("eventid", "entered_at"))

APPLY_RELEASE_UPDATES_SQL = f"""
WITH base AS (
  SELECT * FROM attacks
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY entered_at DESC NULLS LAST, {BASE_TIE_ORDER}) = 1),
win AS (
  SELECT * FROM attack_updates WHERE change_type IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY changed_at DESC, (change_type = 'delete') DESC,
                                      release_year DESC NULLS LAST, {CHANGE_TIE_ORDER}) = 1)
SELECT coalesce(w.eventid, b.eventid) AS eventid,
       CASE WHEN w.eventid IS NULL THEN b.iyear ELSE w.iyear END AS iyear,
       CASE WHEN w.eventid IS NULL THEN b.country_txt ELSE w.country_txt END AS country_txt,
       CASE WHEN w.eventid IS NULL THEN b.city ELSE w.city END AS city,
       CASE WHEN w.eventid IS NULL THEN b.gname ELSE w.gname END AS gname,
       CASE WHEN w.eventid IS NULL THEN b.nkill ELSE w.nkill END AS nkill,
       CASE WHEN w.eventid IS NULL THEN b.nwound ELSE w.nwound END AS nwound,
       w.release_year AS last_release
FROM base b FULL JOIN win w ON b.eventid = w.eventid
WHERE w.change_type IS DISTINCT FROM 'delete'
ORDER BY eventid
"""


def records_as_of_date(attacks: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """The records as the database held them at a time, with every export column.

    Rows entered and changes made later are left out; the rest is merged as in
    ``apply_release_updates``.  Adds ``recorded_at``, when the record got its present
    form, and ``release_year`` of the change that gave it (NULL: none did).
    """
    time = F.lit(as_of).cast("timestamp_ntz")
    merged = merge_changes(latest_records(attacks.where(F.col("entered_at") <= time)),
                           winning_changes(updates.where(F.col("changed_at") <= time)))
    return merged.withColumns({
        "recorded_at": F.coalesce("last_changed_at", "entered_at"),
        "release_year": F.col("last_release")}).drop("last_changed_at", "last_release")


RECORDS_AS_OF_DATE_SQL = f"""
WITH base AS (
  SELECT * FROM attacks WHERE entered_at <= TIMESTAMP {{as_of}}
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY entered_at DESC, {BASE_TIE_ORDER}) = 1),
win AS (
  SELECT * FROM attack_updates
  WHERE change_type IN ('upsert', 'delete') AND changed_at <= TIMESTAMP {{as_of}}
  QUALIFY row_number() OVER (PARTITION BY eventid
                             ORDER BY changed_at DESC, (change_type = 'delete') DESC,
                                      release_year DESC NULLS LAST, {CHANGE_TIE_ORDER}) = 1)
SELECT eventid, changed_at AS recorded_at, release_year, iyear, country_txt, city, gname,
       nkill, nwound
FROM win WHERE change_type = 'upsert'
UNION ALL
SELECT eventid, entered_at, NULL, iyear, country_txt, city, gname, nkill, nwound
FROM base WHERE eventid NOT IN (SELECT eventid FROM win)
ORDER BY eventid
"""


def release_change_summary(attacks: DataFrame, updates: DataFrame) -> DataFrame:
    """Records inserted, revised and deleted by each release.

    ``kind`` is ``delete`` for deletes, ``revise`` for upserts of an eventid
    present in the export, ``insert`` for other upserts; ``records`` counts
    distinct eventids per (release_year, kind).  Existence is a semi-join
    against the export's distinct eventids, computed by the planner's join.
    """
    valid = updates.where(F.col("change_type").isin(UPSERT, DELETE)).select(
        "eventid", "release_year", "change_type").distinct()
    known = attacks.select(F.col("eventid").alias("_id")).distinct().withColumn(
        "_known", F.lit(True))
    joined = valid.join(known, valid["eventid"] == known["_id"], "left")
    kind = (
        F.when(F.col("change_type") == DELETE, F.lit("delete"))
        .when(F.col("_known").isNotNull(), F.lit("revise"))
        .otherwise(F.lit("insert"))
    )
    per_kind = joined.select("release_year", kind.alias("kind"), "eventid").distinct()
    counts = per_kind.groupBy("release_year", "kind").agg(F.count(F.lit(1)).alias("records"))
    return sort_by(counts, ["release_year", "kind"])


RELEASE_CHANGE_SUMMARY_SQL = """
SELECT u.release_year,
       CASE WHEN u.change_type = 'delete' THEN 'delete'
            WHEN u.eventid IN (SELECT eventid FROM attacks) THEN 'revise'
            ELSE 'insert' END AS kind,
       count(DISTINCT u.eventid) AS records
FROM attack_updates u WHERE u.change_type IN ('upsert', 'delete')
GROUP BY 1, 2 ORDER BY release_year, kind
"""
