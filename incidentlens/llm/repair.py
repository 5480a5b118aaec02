"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Rows can be kept, given another role or deleted,
and empty turns can be inserted; every edit has a price.  The cheapest repair is
the lightest derivation of a weighted deduction system.  Its items are "the rows
up to here are repaired and end in this role"; an agenda pops them by cost, then
by the letters of their edits.  Every deduction appends an edit, so it never
makes an item lighter, and the first time that an item is popped is final.

Rows are repaired in blocks of at most ``BLOCK``, from every role a block may
follow to every role it may end in.  Derivations of neighbouring blocks join
into derivations of both, a few hundred at a time, until each conversation has
one.  Each block then reads its own edits from the roles at its borders.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.ordered import joined_sha256, ordered_turns
from incidentlens.session import stage

BLOCK_BITS = 8
# Neighbouring blocks joined in one step.
FAN_IN = 256

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# Which roles may follow which; "-" stands for the start of a conversation.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
ENDS = "-a"

SOLID = r"[^\x20\x09-\x0D]"
DERIVATIONS = "array<struct<start string, end string, cost long, audit string, via string>>"
_DERIVATIONS = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()),
                                   ("cost", pa.int64()), ("audit", pa.string()),
                                   ("via", pa.string())]))


def deductions(rows: list[dict], at: int, role: str):
    """Edits that go on from an item: price, letter, rows used, role, new role name."""
    follows = FOLLOWS[role]
    for new in ROLES:
        if new in follows:
            yield INSERT, "I", 0, new
    if at == len(rows):
        return
    yield DELETE, "D", 1, role
    fault, initial = rows[at]["fault"], rows[at]["initial"]
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if initial and initial in follows:
        yield KEEP + extra, "K", 1, initial
    for new in ROLES:
        if new in follows:
            yield REROLE + extra, "R", 1, new


def lightest_repairs(rows: list[dict], start: str) -> dict[str, tuple[int, str]]:
    """The cheapest repair of some rows after ``start``, for every role it can end in."""
    agenda, final = [(0, "", 0, start)], {}
    while agenda:
        cost, audit, at, role = heappop(agenda)
        if (at, role) in final:
            continue
        final[at, role] = cost, audit
        if sum((len(rows), end) in final for end in FOLLOWS) == len(FOLLOWS):
            break
        for price, letter, used, new in deductions(rows, at, role):
            if (at + used, new) not in final:
                heappush(agenda, (cost + price, audit + letter, at + used, new))
    return {role: found for (at, role), found in final.items() if at == len(rows)}


def join_repairs(blocks: list[list[dict]]) -> list[dict]:
    """Join the repairs of neighbouring blocks; ``via`` names the roles at borders."""
    done = {(d["start"], d["end"]): (d["cost"], d["audit"], d["via"]) for d in blocks[0]}
    for block in blocks[1:]:
        longer = {}
        for (start, border), (cost, audit, via) in done.items():
            for d in block:
                if d["start"] == border:
                    new = cost + d["cost"], audit + d["audit"], via + border + d["via"]
                    key = start, d["end"]
                    longer[key] = min(longer.get(key, new), new)
        done = longer
    return [dict(start=s, end=e, cost=c, audit=a, via=v) for (s, e), (c, a, v) in done.items()]


def replay(rows: list[dict], start: str, audit: str):
    """The turns that edits leave: place of the row (None: inserted) and role."""
    at, role = 0, start
    for letter in audit:
        if letter == "D":
            at += 1
        elif letter == "K":
            role = rows[at]["initial"]
            yield rows[at]["place"], None, letter
            at += 1
        else:
            role = FOLLOWS[role][-1]
            yield (rows[at]["place"] if letter == "R" else None), ROLES[role], letter
            at += letter == "R"


def _mapped(function, names, types):
    """A batch function from one that turns a row into a list of rows."""
    def run(stream):
        for batch in stream:
            out = [new for row in batch.to_pylist() for new in function(row)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], t or batch.schema.field(name).type)
                 for i, (name, t) in enumerate(zip(names, types))], names=names)
    return run


def with_faults(turns: DataFrame) -> DataFrame:
    """Add each row's first fault: ``blank``, ``duplicate``, ``truncated`` or NULL.

    Of equal rows the first is told by its place, which no other row has, so
    many equal rows don't meet in one task.
    """
    told = F.md5(F.concat_ws("\n", "role", "text"))
    solid = turns.where(F.col("text").rlike(SOLID))
    first = solid.groupBy("conv", told.alias("told")).agg(F.min("place").alias("place"))
    return turns.join(first.select("place", F.lit(True).alias("first")), "place", "left").select(
        "conv", "turn", "role", "text", "place",
        F.when(~F.col("text").rlike(SOLID), "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").alias("fault"))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text"):
    """Repair all conversations; returns the repaired turns and a report.

    Turns: the id, ``position`` (ascending), ``role, text`` and ``edit`` (K kept,
    R with another role, I inserted).  Report, one row per conversation: the id,
    ``gaps`` in the turn numbers, rows that are ``blank``, ``duplicate`` (of an
    earlier row) or ``truncated`` (no closing mark), ``illegal`` neighbours,
    the ``cost`` of the cheapest repair and its ``audit``, one letter per edit.

    Rows are ordered by turn (NULL first), role and text.  NULL roles and texts
    are empty, repeated rows are duplicates, rows without an id are left out, other
    columns are ignored, and no rows give empty tables.
    """
    turns = stage(with_faults(ordered_turns(rows, conv_col, turn_col, role_col, text_col)),
                  "repair-faults")[0]
    id_type = turns.schema["conv"].dataType.simpleString()
    row = F.struct("place", F.substring("role", 1, 1).alias("initial"), "fault")
    blocks = turns.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"))

    def solve(r):
        first = lightest_repairs
        found = [dict(start=s, end=e, cost=c, audit=a, via="")
                 for s in FOLLOWS for e, (c, a) in first(r["rows"], s).items()]
        initials = [x["initial"] for x in r["rows"]]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return [(r["conv"], r["block"], r["rows"], found, initials[0], initials[-1], illegal)]

    row_type = "array<struct<place long, initial string, fault string>>"
    solved, _ = stage(blocks.mapInArrow(
        _mapped(solve, ["conv", "block", "rows", "repairs", "first", "last", "illegal"],
                [None, pa.int64(), None, _DERIVATIONS, pa.string(), pa.string(), pa.int64()]),
        f"conv {id_type}, block long, rows {row_type}, repairs {DERIVATIONS}, first string, "
        "last string, illegal long"), "repair-blocks")
    along = Window.partitionBy("conv").orderBy("block")
    solved = solved.withColumn("number", F.row_number().over(along) - 1)
    joined = solved.select("conv", "number", "repairs", "first", "last", "illegal")

    def join(r):
        parts = r["parts"]
        borders = sum(a["last"] + b["first"] not in ("su", "ua", "au")
                      for a, b in zip(parts, parts[1:]))
        return [(r["conv"], r["number"], join_repairs([p["repairs"] for p in parts]),
                 parts[0]["first"], parts[-1]["last"], borders + sum(p["illegal"] for p in parts))]

    while True:
        groups = joined.groupBy("conv", F.floor(F.col("number") / FAN_IN).cast("int").alias("group")
                                ).agg(F.sort_array(F.collect_list(F.struct(
                                    "number", "first", "last", "illegal", "repairs"))).alias("parts"))
        joined, _ = stage(groups.withColumnRenamed("group", "number").mapInArrow(
            _mapped(join, ["conv", "number", "repairs", "first", "last", "illegal"],
                    [None, pa.int32(), _DERIVATIONS, pa.string(), pa.string(), pa.int64()]),
            f"conv {id_type}, number int, repairs {DERIVATIONS}, first string, last string, "
            "illegal long"), "repair-joined")
        if joined.where("number > 0").limit(1).count() == 0:
            break
    whole = F.filter("repairs", lambda d: (d["start"] == "-") & d["end"].isin(*ENDS))
    best = F.array_min(F.transform(whole, lambda d: F.struct(
        d["cost"].alias("cost"), d["audit"].alias("audit"), d["via"].alias("via"),
        d["end"].alias("end"))))
    goals = joined.select("conv", "illegal", best.alias("best")).select("conv", "illegal", "best.*")

    counts = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
        .cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    report = counts.join(goals, "conv").select(
        F.col("conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal",
        "cost", "audit")

    def edited(r):
        borders = f"-{r['via']}{r['end']}"
        start, end = borders[r["number"]], borders[r["number"] + 1]
        audit = next(d["audit"] for d in r["repairs"] if (d["start"], d["end"]) == (start, end))
        first = r["block"] << BLOCK_BITS + 2
        return [(r["conv"], first + i, *turn)
                for i, turn in enumerate(replay(r["rows"], start, audit))]

    edits = solved.join(goals.select("conv", "via", "end"), "conv").mapInArrow(
        _mapped(edited, ["conv", "position", "place", "new_role", "edit"],
                [None, pa.int64(), pa.int64(), pa.string(), pa.string()]),
        f"conv {id_type}, position long, place long, new_role string, edit string")
    said = turns.select("place", "role", "text")
    repaired = edits.join(said, "place", "left").select(
        F.col("conv").alias(conv_col), "position", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit")
    return repaired, report


def repair_digests(rows: DataFrame, conversations: DataFrame, conv_col: str = "conv_id"
                   ) -> DataFrame:
    """The report on every id of ``conversations``, with a digest of the repaired turns.

    ``repaired_sha256`` covers ``role:text`` of all turns, joined by new lines.
    Conversations without rows have no faults and the digest of an empty text.
    """
    repaired, report = repair_conversations(rows, conv_col)
    lines = repaired.select(conv_col, "position",
                            F.concat_ws(":", "role", "text").alias("line"))
    digests = joined_sha256(lines, conv_col, ["position"], "line", "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(conv_col).where(F.col(conv_col).isNotNull()).distinct()
            .join(report, conv_col, "left").join(digests, conv_col, "left")
            .select(conv_col, *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
