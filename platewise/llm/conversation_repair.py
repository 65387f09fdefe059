"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation should hold an optional system turn, then user and assistant in
turn. Its rows are taken by ``turn`` (nulls first), ties by role and text. Each row
may have one fault: ``blank`` (no character but white space), else ``duplicate``
(role and text seen earlier), else ``truncated`` (it does not end in ``.``, ``!``
or ``?``). The cheapest edits make the roles follow the pattern:

* ``K``: keep a row, for nothing; 1 if it is truncated
* ``R``: give it the role user or assistant, for 2; 1 more if it is truncated
* ``D``: delete it, for 3; blank and duplicate rows must go
* ``I``: insert an empty user or assistant turn, for 2

The edits form a lattice of rows and pattern states. Dijkstra's search runs in it
from both ends until no cheaper crossing is left and all that cost the same are
found; of these the audit (the edits in order) that is least in ASCII wins.

Long conversations are searched in blocks, from every state to every state, and
the blocks' results are joined, so no task needs a whole conversation's search.
The repaired turns are written as a stream; only the audit, one letter for a row,
is held whole. Null roles and texts count as one space. Rows with a null conv_id
are one conversation; repeated rows are duplicates. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.workers import ship_by_value
from platewise.session import materialize

#: Rows searched together.
BLOCK = 256
INSERT, DELETE, REROLE, TRUNCATED = 2, 3, 2, 1

# States: nothing kept yet, after system, after user, after assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

_SEEN = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def _next(state: int) -> int:
    """The role that follows: an assistant after a user, else a user."""
    return ASSISTANT if state == USER else USER


def _edits(row: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible in a state, as (letter, cost, new state). ``row`` is a row's code, None behind the last."""
    yield "I", INSERT, _next(state)
    if row is None:
        return
    yield "D", DELETE, state
    if row != "d":
        extra = TRUNCATED if row.isupper() else 0
        role = _INITIALS.get(row.lower())
        if role == _next(state) or (role == SYSTEM and state == NOTHING):
            yield "K", extra, role
        yield "R", REROLE + extra, _next(state)


def _steps(row: str | None) -> tuple[list, list]:
    """The edits of a row by the state they start in, and by the state they end in: (letter, cost, other state, rows used)."""
    onward, back = [[], [], [], []], [[], [], [], []]
    for state in range(4):
        for letter, cost, new in _edits(row, state):
            onward[state].append((letter, cost, new, letter != "I"))
            back[new].append((letter, cost, state, letter != "I"))
    return onward, back


STEPS = {row: _steps(row) for row in (None, *"suaxSUAXd")}


def cheapest_audit(rows: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits of ``rows`` that lead from state ``start`` to one of ``ends``.

    Each code stands for a row: ``s``, ``u``, ``a`` or ``x`` (another role), in upper
    case if truncated, ``d`` if it must be deleted.
    """
    n = len(rows)
    codes = [*rows, None]
    # Among equal costs each search goes on in its own direction, so that edits without cost are followed in order.
    forward, reverse = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    done_f: dict[tuple[int, int], tuple[int, str]] = {}
    done_r: dict[tuple[int, int], tuple[int, str]] = {}
    best: tuple[int, str] | None = None
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best[0]):
        if forward[0][0] <= reverse[0][0]:
            cost, i, audit, state = heappop(forward)
            if (i, state) in done_f:
                continue
            done_f[i, state] = cost, audit
            met = done_r.get((i, state))
            if met and (best is None or (cost + met[0], audit + met[1]) < best):
                best = cost + met[0], audit + met[1]
            for letter, price, new, used in STEPS[codes[i]][0][state]:
                met = done_r.get((i + used, new))
                if met and (best is None or (cost + price + met[0], audit + letter + met[1]) < best):
                    best = cost + price + met[0], audit + letter + met[1]
                if (i + used, new) not in done_f:
                    heappush(forward, (cost + price, i + used, audit + letter, new))
        else:
            cost, left, audit, state = heappop(reverse)
            i = n - left
            if (i, state) in done_r:
                continue
            done_r[i, state] = cost, audit
            met = done_f.get((i, state))
            if met and (best is None or (cost + met[0], met[1] + audit) < best):
                best = cost + met[0], met[1] + audit
            for row, used in ((codes[i], 0), (codes[i - 1] if i else None, 1)):
                for letter, price, old, uses in STEPS[row][1][state] if i or not used else ():
                    if uses != used:
                        continue
                    met = done_f.get((i - used, old))
                    if met and (best is None or (cost + price + met[0], met[1] + letter + audit) < best):
                        best = cost + price + met[0], met[1] + letter + audit
                    if (i - used, old) not in done_r:
                        heappush(reverse, (cost + price, left + used, letter + audit, old))
    return best


def block_audits(rows: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a block between all states; the last block ends where a conversation may."""
    found = []
    for start in (NOTHING,) if first else range(4):
        for end, ends in ((NOTHING, FINAL),) if last else ((s, (s,)) for s in range(4)):
            audit = cheapest_audit(rows, start, ends)
            if audit:
                found.append({"start": start, "end": end, "cost": audit[0], "audit": audit[1]})
    return found


def join_audits(blocks: list[list[dict]]) -> tuple[int, str]:
    """The cheapest audit through consecutive blocks."""
    reached = {NOTHING: (0, "")}
    for block in blocks:
        onward: dict[int, tuple[int, str]] = {}
        for path in block:
            if path["start"] in reached:
                cost, audit = reached[path["start"]]
                whole = cost + path["cost"], audit + path["audit"]
                onward[path["end"]] = min(onward.get(path["end"], whole), whole)
        reached = onward
    return reached[NOTHING]


def _audit_blocks(rows: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    blocks = list(zip(rows.to_pylist(), first.to_pylist(), last.to_pylist()))
    known = {block: block_audits(*block) for block in set(blocks)}  # short conversations are often alike
    found = [known[block] for block in blocks]
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))


def _join_blocks(blocks: pa.Array) -> pa.Array:
    found = [join_audits(b.as_py()) for b in blocks]
    return pa.array([{"cost": c, "audit": a} for c, a in found], pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def mark_faults(turns: DataFrame) -> DataFrame:
    """The rows of (conv_id, turn, role, text) with their place in the conversation from 0, fault and lattice code."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    placed = rows.withColumns({
        "place": F.row_number().over(order).cast("long") - 1,
        "pair": F.concat(F.lag(initial).over(order), initial),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
    })
    fault = (
        F.when(~F.col("text").rlike(_SEEN), "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~F.col("text").rlike(_ENDED), "truncated")
    )
    code = F.when(initial.isin(*_INITIALS), initial).otherwise("x")
    marked = placed.withColumn("fault", fault)
    return marked.withColumn(
        "code", F.when(F.col("fault") == "truncated", F.upper(code)).when(F.col("fault").isNotNull(), "d").otherwise(code)
    )


def audit_faults(marked: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation of ``mark_faults``."""
    sums = ["blank", "duplicate", "truncated", "illegal", "turns"]
    last = F.max("block").over(Window.partitionBy("conv_id"))
    blocks = (
        marked.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("conv_id", "block").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda r: r["code"]), "").alias("rows"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in sums[:3]],
            F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.count_if(F.col("new_turn")).alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        ).withColumn("last", F.col("block") == last)
    )
    paths = "array<struct<start:int,end:int,cost:bigint,audit:string>>"
    searched = blocks.repartition("conv_id", "block").withColumn("paths", F.arrow_udf(_audit_blocks, paths)("rows", F.col("block") == 0, "last"))
    whole = searched.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "paths"))), lambda b: b["paths"]).alias("paths"),
        *[F.sum(s).alias(s) for s in sums], F.min("low").alias("low"), F.max("high").alias("high"),
    )
    joined = whole.withColumn("found", F.arrow_udf(_join_blocks, "struct<cost:bigint,audit:string>")("paths"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    return joined.select("conv_id", gaps, *sums[:4], "found.cost", "found.audit")


_TURNS = "conv_id long, place long, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the audits to rows sorted by conversation, each led by its audit; gives the repaired turns."""
    names = [c.split()[0] for c in _TURNS.split(", ")]
    conv, audit, at, state, place = None, "", 0, NOTHING, 0
    for batch in batches:
        out: list[tuple] = []

        def insert_all() -> None:
            nonlocal at, state, place
            while at < len(audit) and audit[at] == "I":
                state = _next(state)
                out.append((conv, place, ROLES[state], ""))
                at, place = at + 1, place + 1

        for conv_id, row_audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if row_audit is not None:
                conv, audit, at, state, place = conv_id, row_audit, 0, NOTHING, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[:1] == "s" else _next(state)
                    out.append((conv, place, role if edit == "K" else ROLES[state], text))
                    place += 1
            insert_all()
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], names)


def _digest(turns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from its turns in order."""
    conv, digest = None, None
    for batch in turns:
        done = []
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "digest"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "digest"])


def _led_by_audit(marked: DataFrame, audits: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    rows = marked.select("conv_id", "place", none.alias("audit"), "role", "text")
    leads = audits.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit", none.alias("role"), none.alias("text"))
    return leads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "audit", "role", "text")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (conv_id, place from 0, role, text) and a report for each conversation."""
    marked = materialize(mark_faults(turns), "marked-turns")
    audits = materialize(audit_faults(marked), "audits")
    return _led_by_audit(marked, audits).mapInArrow(_apply, _TURNS), audits


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of the repaired turns for every conv_id of ``conversations``, also those without turns."""
    marked = materialize(mark_faults(turns), "marked-turns")
    audits = materialize(audit_faults(marked), "audits")
    digests = _led_by_audit(marked, audits).mapInArrow(lambda batches: _digest(_apply(batches)), "conv_id long, digest string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = ids.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    found = found.join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return found.select(
        F.col("id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


ship_by_value(__name__)
