"""Find credentials in texts and tell live-looking ones from copied examples.

A pattern alone cannot tell a real key from the one in everybody's tutorial.
So the values found are hashed and counted over the whole corpus: one that
many owners hold is an example; one that stays with few owners looks live.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlens.llm.words import batches
from incidentlens.session import stage

# kind: (pattern, group that holds the value, its least length, strings of
# which a text that matches has one in lower case)
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 12,
               ("passw", "secret", "token", "api")),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18, ("akia",)),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16, ("",)),
    "key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
            0, 1, ("private key-----",)),
    "token": (re.compile(r"\b(?:gh[opsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}"
                         r"|(?<![\w-])eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,})"), 0, 1,
              ("gho_", "ghp_", "ghs_", "ghu_", "xox", "eyj")),
}
KINDS = tuple(PATTERNS)
BASE_KINDS = KINDS[:3]
# A value that more owners than this hold is an example.
MOST_OWNERS = 2

_SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()),
                   ("end", pa.int32()), ("value", pa.string())])


def find_secrets(text: str) -> list[dict]:
    """Spans of one text by start, then kind; the value is a SHA-256 digest."""
    found = []
    lower = text.encode("utf-8", "surrogatepass").lower()
    for rank, (kind, (pattern, group, least, hints)) in enumerate(PATTERNS.items()):
        if any(hint.encode() in lower for hint in hints):
            for match in pattern.finditer(text):
                value = match[group]
                if len(value) >= least:
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    found.append({"start": match.start(), "rank": rank, "kind": kind,
                                  "end": match.end(), "value": digest})
    return sorted(found, key=lambda span: (span["start"], span["rank"]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "doc_id", owner_col: str = "source",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """Every row's secrets, each with how widely its value is held.

    Returns per row the id and ``secrets``: an array of ``start, rank, kind,
    end, value, repos, owners, live`` in text order, positions in characters.
    ``value`` is a digest, so the result holds no secret.  ``repos`` and
    ``owners`` count the distinct repositories and owners that hold the value;
    a NULL one counts as no owner.  NULL and empty texts have no secrets.
    Repeated rows are reported each, and other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("repo", docs.schema[repo_col].dataType),
        T.StructField("owner", docs.schema[owner_col].dataType),
        *T.StructType.fromDDL("secrets array<struct<start int, rank int, kind string, "
                              "end int, value string>>")])

    def scan(stream):
        for batch in batches(stream):
            spans = [find_secrets(text or "") for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(spans, pa.list_(_SPAN))], names=schema.names)

    columns = [F.col(c).alias(n) for c, n in
               ((id_col, "id"), (repo_col, "repo"), (owner_col, "owner"), (text_col, "text"))]
    found, _ = stage(docs.select(*columns).mapInArrow(scan, schema)
                     .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.where(F.size("secrets") > 0).select(
        "row", "repo", "owner", F.explode("secrets").alias("s"))
    held = each.groupBy(F.col("s.value").alias("value")).agg(
        F.countDistinct("repo").alias("repos"), F.countDistinct("owner").alias("owners"))
    judged = (each.select("row", "s", F.col("s.value").alias("value")).join(held, "value")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "s.start", "s.rank", "s.kind", "s.end", "s.value", "repos", "owners",
                  (F.col("owners") <= most_owners).alias("live")))).alias("judged")))
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.select("id", "row").join(judged, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("judged", none).alias("secrets"))


def _count(condition) -> Column:
    return F.size(F.filter("secrets", condition)).cast("long")


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, spans as text, and how many look live."""
    scanned = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return scanned.select(
        "doc_id", *(_count(_is_kind(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
        _count(lambda s: s["live"]).alias("n_live"),
        _count(lambda s: ~s["live"]).alias("n_examples"))
