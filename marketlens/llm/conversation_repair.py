"""The cheapest edits that turn a damaged conversation into a well-formed one.

A well-formed conversation is empty, or alternates between user and assistant after at most one
system turn. Its roles are aligned with the alternating pattern of every feasible length by edit
distance. An alignment is worked out only in the band that the best cost so far leaves open, and
is traced back to its letters, so that equally cheap ones can be compared. Long conversations are
aligned in blocks of turns; between blocks only the role reached matters.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.turns import conversation_digests, ordered_turns
from marketlens.session import store

INSERT, REROLE, DELETE = 3, 3, 4
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 3
BLOCK = 32
#: A role reached at such a cost above the cheapest one's is never part of a cheapest repair:
#: an insertion and a deletion make up for it.
SLACK = INSERT + DELETE
WHITE = r"\x20\x09-\x0D"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _next_role(last: str) -> str:
    return "a" if last == "u" else "u"


def _patterns(last: str, length: int) -> list[str]:
    """The role initials that may follow ``last`` (empty at the start), cut at ``length``."""
    turns = _next_role(last) + _next_role(_next_role(last))
    plain = (turns * (length // 2 + 1))[:length]
    return [plain, "s" + plain[:-1]] if length and not last else [plain]


def _align(roles: str, faults: str, pattern: str, limit: int) -> tuple[int, str] | None:
    """Cost and ASCII-least letters of the cheapest edits from ``roles`` to ``pattern``; None if over ``limit``.

    Insertions come before a turn, never after the last one.
    """
    n, m = len(roles), len(pattern)

    def shift(turns: int, outputs: int) -> int:
        return INSERT * (outputs - turns) if outputs > turns else DELETE * (turns - outputs)

    def kept(i: int, j: int) -> tuple[int, str] | None:
        if roles[i] != pattern[j] and pattern[j] == "s":
            return None
        same = roles[i] == pattern[j]
        return (0 if same else REROLE) + (TRUNCATED if faults[i] == "t" else 0), "K" if same else "R"

    # cost[i][j]: the least cost of what follows when i turns are read and j are written.
    far = limit + 1
    cost: list[dict[int, int]] = [{} for _ in range(n)] + [{m: 0}]
    for i in range(n - 1, -1, -1):
        here, below = cost[i], cost[i + 1]
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            if shift(i, j) + shift(n - i, m - j) > limit:
                continue
            best = below.get(j, far) + DELETE
            if j < m:
                if pattern[j] != "s":
                    best = min(best, here.get(j + 1, far) + INSERT)
                if j + 1 in below and (keep := kept(i, j)):
                    best = min(best, below[j + 1] + keep[0])
            if best <= limit:
                here[j] = best
    if 0 not in cost[0]:
        return None
    i = j = 0
    letters = []
    while i < n:
        left = cost[i][j]
        if cost[i + 1].get(j, far) + DELETE == left:
            letters.append("D")
            i += 1
        elif j < m and pattern[j] != "s" and cost[i].get(j + 1, far) + INSERT == left:
            letters.append("I")
            j += 1
        else:
            letters.append(kept(i, j)[1])
            i, j = i + 1, j + 1
    return cost[0][0], "".join(letters)


@lru_cache(1 << 16)
def _align_block(roles: str, faults: str, last: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a block of turns after the role ``last``, by the role that they end with."""
    n, best = len(roles), {}
    limit = SLACK  # above the cost of taking each turn as it comes
    written = last
    for role, fault in zip(roles, faults):
        fits = role == _next_role(written) or (role == "s" and not written)
        written = role if fits else _next_role(written)
        limit += (0 if fits else REROLE) + (TRUNCATED if fault == "t" else 0)
    lengths = sorted(range(n + limit // INSERT + 1), key=lambda length: abs(length - n))
    for length in lengths:
        if (INSERT if length > n else DELETE) * abs(length - n) > limit:
            continue
        for pattern in _patterns(last, length):
            end = pattern[-1:] or last
            found = _align(roles, faults, pattern, min(limit, best[end][0]) if end in best else limit)
            if found:
                best[end] = min(best.get(end, found), found)
                limit = min(limit, found[0] + SLACK)
    return best


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and the letters of its edits: Keep, Rerole, Delete or Insert, ASCII-least among equals.

    ``roles`` has the initial of each turn's role (s, u, a or x for any other), ``faults`` its first
    fault: b for blank or d for duplicate, which must go, t for truncated, - for none.
    """
    staying = [i for i, fault in enumerate(faults) if fault not in "bd"]
    gone = len(roles) - len(staying)
    roles, faults = ("".join(text[i] for i in staying) for text in (roles, faults))
    reached = {"": (DELETE * gone, "")}
    for at in range(0, len(roles), BLOCK):
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in reached.items():
            for end, (more, letters) in _align_block(roles[at:at + BLOCK], faults[at:at + BLOCK], last).items():
                found = (cost + more, audit + letters)
                after[end] = min(after.get(end, found), found)
        reached = after
    missing = {"": 0, "a": 0, "u": 1, "s": 2}
    cost, audit = min((cost + INSERT * missing[end], audit + "I" * missing[end]) for end, (cost, audit) in reached.items())
    # Turns that must go are deleted before anything is inserted at their place.
    edits = re.findall("I*[DKR]", audit)
    before = [here - last - 1 for last, here in zip([-1, *staying], [*staying, len(staying) + gone])]
    return cost, "".join("D" * n + e for n, e in zip(before, [*edits, audit[len("".join(edits)):]]))


def _edits(roles: Column, faults: Column) -> Column:
    @F.arrow_udf("cost long, audit string")
    def edits(roles: pa.Array, faults: pa.Array) -> pa.Array:
        found = [cheapest_edits(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())],
                                          names=["cost", "audit"])

    return edits(roles, faults)


def _steps(batches):
    """Batches of audits to a row for each turn of the repaired conversations."""
    for batch in batches:
        for conv_id, places, roles, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "places", "roles", "audit"))):
            rows, read, last = [], 0, ""
            for letter in audit:
                if letter != "D":
                    last = roles[read] if letter == "K" else _next_role(last)
                    # No turn has a negative place; different ones spread the rows over the tasks of a join.
                    rows.append((len(rows), letter, last, -1 - len(rows) if letter == "I" else places[read]))
                read += letter != "I"
            if rows:
                position, edit, role, place = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv_id] * len(rows), pa.int64()), pa.array(position, pa.int64()), pa.array(edit), pa.array(role), pa.array(place, pa.int64())],
                    ["conv_id", "position", "edit", "initial", "taken"])


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, role, fault``: initials of each turn's role and first fault; texts stay behind."""
    final = F.regexp_extract("text", rf"([^{WHITE}])[{WHITE}]*\z", 1)
    initial = F.substring("role", 1, 1)
    marks = turns.select("conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                         F.when(final == "", "b").when(~final.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
                         F.unhex(F.sha2(F.concat_ws(":", "role", "text"), 256)).alias("digest"))
    first = marks.groupBy("conv_id", "digest").agg(F.min("place").alias("first")).select("first")
    again = F.col("first").isNull() & (F.col("fault") != "b")
    return marks.join(first, F.col("place") == F.col("first"), "left").withColumn("fault", F.when(again, "d").otherwise(F.col("fault")))


class Repair:
    """Audits and repaired turns of ``turns`` (conv_id, turn, role, text).

    Turns stand in order of ``turn``, nulls first, those of one turn by role and text. A turn is
    blank without a visible character, a duplicate if role and text were seen before in the
    conversation, truncated if its last visible character is none of ``. ! ?``; the first of these
    counts. Null roles and texts are empty ones. Rows without conv_id make up one conversation.
    """

    def __init__(self, turns: DataFrame):
        self.turns = ordered_turns(turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))))
        # One small entry a turn is gathered for each conversation, as its audit has one letter a turn.
        rows = (_faults(self.turns).groupBy("conv_id")
                .agg(F.array_sort(F.collect_list(F.struct("place", "turn", "role", "fault"))).alias("rows")))
        joined = rows.select("conv_id", F.col("rows.place").alias("places"), F.array_compact(F.array_distinct("rows.turn")).alias("numbers"),
                             F.array_join("rows.role", "").alias("roles"), F.array_join("rows.fault", "").alias("faults"))
        self.found = store(joined.select("*", _edits(F.col("roles"), F.col("faults")).alias("edits")).select("*", "edits.*").drop("edits"), "audits")

    def audits(self) -> DataFrame:
        """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation."""
        def count(column: str, pattern: str) -> Column:
            return F.regexp_count(column, F.lit(pattern)).cast("long")

        numbers = F.col("numbers")
        gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
        return self.found.select(
            "conv_id", gaps.cast("long").alias("gaps"), count("faults", "b").alias("blank"), count("faults", "d").alias("duplicate"),
            count("faults", "t").alias("truncated"), (F.length("roles") - 1 - count("roles", "(?=su|ua|au)")).alias("illegal"), "cost", "audit")

    def repaired_turns(self) -> DataFrame:
        """``conv_id, position, edit, role, text``: the turns of the repaired conversations; inserted ones are empty."""
        steps = self.found.select("conv_id", "places", "roles", "audit").mapInArrow(
            _steps, "conv_id long, position long, edit string, initial string, taken long")
        name = F.when(F.col("initial") == "u", "user").otherwise("assistant")
        return (steps.join(self.turns.select("place", "role", "text"), F.col("taken") == F.col("place"), "left")
                .select("conv_id", "position", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(name).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audits with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``.

    Each conv_id of ``conversations`` has a row, also where none of its turns is left.
    """
    repair = Repair(turns)
    line = F.concat(F.when(F.col("position") > 0, "\n").otherwise(""), "role", F.lit(":"), "text")
    digests = (conversation_digests(repair.repaired_turns().withColumn("repaired_sha256", line), "position", [], ["repaired_sha256"])
               .withColumnRenamed("conv_id", "digest_id"))
    audits = repair.audits().withColumnRenamed("conv_id", "audit_id")
    ids = conversations.select("conv_id").distinct()
    whole = (ids.join(audits, F.col("conv_id").eqNullSafe(F.col("audit_id")), "left")
             .join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return whole.select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256"))
