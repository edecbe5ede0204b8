"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has messages of the roles user and assistant in turn, user
first and assistant last, perhaps after one system message.  The cheapest edits are a
shortest path over four states: nothing yet, or the role of the last message.

Conversations are cut into chunks that are searched backward at the same time, each
from guessed costs at its end.  What a chunk passes on soon depends on that guess only
by a constant, so a few more passes over the chunks that guessed wrongly settle even
one conversation that holds most messages.  The settled costs then lead a forward
trace through every chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.columns import materialized

SPACE = r"\x20\x09-\x0D"
MESSAGES_PER_CHUNK = 4096
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
ADDED = (2, 2, 3, 2)  # where a message that fits leads: a user's, or after one an assistant's
ROLES = {2: "user", 3: "assistant"}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
LEGAL_PAIRS = {"su", "ua", "au"}
Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 4, 2, 0)
GUESS: Costs = (0, 0, 0, 0)


def _edits(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that deal with a message in ``state``: letter, cost and next state, in order of the letters."""
    edits = [(DELETE, COSTS[DELETE], state)]
    if fault not in "bd":
        extra = TRUNCATED_COST if fault == "t" else 0
        if (state, role) in KEPT:
            edits.append((KEEP, COSTS[KEEP] + extra, KEPT[state, role]))
        edits.append((REROLE, COSTS[REROLE] + extra, ADDED[state]))
    return edits


@cache
def _before(role: str, fault: str, after: Costs) -> Costs:
    """Costs to the end from before a message, given those after it, both less their minimum."""
    costs = [min(cost + after[to] for _, cost, to in _edits(role, fault, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, COSTS[INSERT] + costs[to]) for cost, to in zip(costs, ADDED)]
    return tuple(cost - min(costs) for cost in costs)


@cache
def _choice(role: str, fault: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with a message, least letters first: letters, cost and next state."""

    def paths(state: int, inserts: int) -> Iterator[tuple[int, str, int, int]]:
        for letter, cost, to in _edits(role, fault, state):
            spent = inserts * COSTS[INSERT] + cost
            yield spent + after[to], INSERT * inserts + letter, spent, to
        if inserts < 3:
            yield from paths(ADDED[state], inserts + 1)

    _, letters, cost, to = min(paths(state, 0))
    return letters, cost, to


def _search(roles: str, faults: str, after: Costs) -> list[Costs]:
    """Costs to the end from every place of a chunk, last place first."""
    found = [after]
    for role, fault in zip(reversed(roles), reversed(faults)):
        found.append(_before(role, fault, found[-1]))
    return found


def _trace(roles: str, faults: str, after: Costs, start: int) -> dict:
    """The edits of a chunk that starts in ``start``, their cost and the state they lead to."""
    audit, total, state = [], 0, start
    costs = _search(roles, faults, after)
    for role, fault, rest in zip(roles, faults, reversed(costs[:-1])):
        letters, cost, state = _choice(role, fault, rest, state)
        audit.append(letters)
        total += cost
    return {"audit": "".join(audit), "cost": total, "state": state}


def _with_search(chunks: DataFrame) -> DataFrame:
    """Search the chunks whose costs at the end, ``after``, are not those they were last searched from."""

    def search(roles: pa.Array, faults: pa.Array, after: pa.Array, used: pa.Array, before: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (roles, faults, after, used, before)))
        return pa.array([old if end == last else _search(r, f, tuple(end))[-1] for r, f, end, last, old in rows], pa.list_(pa.int64()))

    function = F.arrow_udf(search, "array<bigint>")
    return chunks.withColumn("before", function("roles", "faults", "after", "used", "before")).withColumn("used", F.col("after"))


def settled_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``after`` to chunks (conv_id, chunk, roles, faults, last): the costs at their end, less the minimum."""

    def vector(costs: Costs) -> Column:
        return F.array(*[F.lit(cost).cast("bigint") for cost in costs])

    none = F.lit(None).cast("array<bigint>")
    guessed = chunks.withColumns({"after": F.when(F.col("last"), vector(AT_END)).otherwise(vector(GUESS)), "used": none, "before": none})
    found = materialized(_with_search(guessed))
    if found.where("not last").isEmpty():
        return found.drop("used", "before")
    while True:
        following = found.select(F.col("conv_id").alias("_conv"), (F.col("chunk") - 1).alias("_chunk"), F.col("before").alias("_after"))
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))
        if found.join(following, same).where("after != _after").isEmpty():
            return found.drop("used", "before")
        updated = found.join(following, same, "left").withColumn("after", F.coalesce("_after", "after"))
        found = materialized(_with_search(updated.drop("_conv", "_chunk", "_after")))


def messages(conversations: DataFrame) -> DataFrame:
    """The columns conv_id, turn, role and text, null roles and texts as empty ones, with the text's ``digest``."""
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
                                ).withColumn("digest", F.sha2("text", 256))


def _order() -> list[Column]:
    """Messages follow their turns, unknown turns first; those of one turn follow role and digest."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _chunks(told: DataFrame, size: int) -> DataFrame:
    """Every conversation's messages in order, cut into chunks of about ``size``.

    ``roles`` has a letter for each message's role and ``faults`` one for its fault;
    ``low``, ``high`` and ``turns`` are the smallest and largest turn and their number.
    """
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    cut_off = ~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    own = F.when(blank, "b").when(cut_off, "t").otherwise(".").alias("own")
    same = ["conv_id", "role", "digest"]
    lines = told.select(*same, "turn", own).groupBy(*same, "turn", "own").agg(F.count("*").cast("int").alias("copies"))
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    firsts = lines.groupBy(*same).agg(F.min(turn).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        *[F.col(c).alias(f"_{c}") for c in same], "first")
    seen = lines.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role"))
                      & (F.col("digest") == F.col("_digest")), "left")
    faults = (F.when(F.col("own") == "b", F.expr("repeat('b', copies)")).when(turn > F.col("first"), F.expr("repeat('d', copies)"))
              .otherwise(F.concat("own", F.expr("repeat('d', copies - 1)"))))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    ordered = (seen.select(*same, "turn", F.repeat(initial, F.col("copies")).alias("roles"), faults.alias("faults"))
               .repartitionByRange("conv_id", *_order()).sortWithinPartitions("conv_id", *_order())
               .select("conv_id", F.spark_partition_id().alias("part"), "turn", "roles", "faults"))
    schema = f"conv_id {told.schema['conv_id'].dataType.simpleString()}, part int, piece int, roles string, faults string, low bigint, high bigint, turns bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = 0
        for batch in batches:
            conv_ids, parts, turns, roles, faults = (column.to_pylist() for column in batch.columns)
            starts = [i for i, conv in enumerate(conv_ids) if i % size == 0 or conv != conv_ids[i - 1]]
            rows = []
            for start, end in zip(starts, starts[1:] + [len(conv_ids)]):
                known = {turn for turn in turns[start:end] if turn is not None}
                rows.append((conv_ids[start], parts[start], piece, "".join(roles[start:end]), "".join(faults[start:end]),
                             min(known, default=None), max(known, default=None), len(known)))
                piece += 1
            types = (batch.schema.field(0).type, pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["conv_id", "part", "piece", "roles", "faults", "low", "high", "turns"])

    chain = Window.partitionBy("conv_id").orderBy("part", "piece")
    return ordered.mapInArrow(cut, schema).select("*", (F.row_number().over(chain) - 1).alias("chunk"),
                                                  F.lead("piece").over(chain).isNull().alias("last")).drop("part", "piece")


def repair_plans(told: DataFrame, chunk_size: int = MESSAGES_PER_CHUNK) -> DataFrame:
    """The faults of every conversation and the cheapest edits that make it sound.

    ``told`` comes from ``messages``.  One row per conversation, a null conv_id being
    one of its own: ``gaps`` (missing turns between the first and the last), ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no sentence end)
    messages, each counted once by its first fault; ``illegal`` (neighbours whose roles
    must not follow each other), ``cost`` and ``audit``.  That has a letter for every
    edit in order: K keep, R change the role, D delete, I insert an empty message.
    Blank and duplicate messages are deleted.  Of equally cheap edits the
    alphabetically first are taken.

    The audit is the only thing that grows with a conversation in one task, by a few
    letters for every message.
    """
    chunks = settled_chunks(_chunks(told, chunk_size))
    part = "struct<audit:string,cost:bigint,state:int>"
    arrow_part = pa.struct([("audit", pa.string()), ("cost", pa.int64()), ("state", pa.int32())])

    def trace(chunk: pa.Array, roles: pa.Array, faults: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (chunk, roles, faults, after)))
        # Only the first chunk's start is known.
        return pa.array([[_trace(r, f, tuple(end), start) for start in range(4 if number else 1)] for number, r, f, end in rows],
                        pa.list_(arrow_part))

    def stitch(conversations: pa.Array) -> pa.Array:
        plans = []
        for chunks in conversations.to_pylist():
            audit, cost, state, illegal, last = [], 0, 0, 0, ""
            low, high, turns = None, None, 0
            for chunk in chunks:
                if chunk["turns"]:
                    turns += chunk["turns"] - (chunk["low"] == high)
                    low, high = chunk["low"] if low is None else low, chunk["high"]
                step = chunk["traces"][state]
                audit.append(step["audit"])
                cost, state = cost + step["cost"], step["state"]
                roles = last + chunk["roles"]
                illegal += sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
                last = roles[-1]
            audit.append(INSERT * (AT_END[state] // COSTS[INSERT]))
            gaps = high - low + 1 - turns if turns else 0
            plans.append({"gaps": gaps, "illegal": illegal, "cost": cost + AT_END[state], "audit": "".join(audit)})
        return pa.array(plans, pa.struct([("gaps", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))

    trace_chunk = F.arrow_udf(trace, f"array<{part}>")
    stitched = F.arrow_udf(stitch, "struct<gaps:bigint,illegal:bigint,cost:bigint,audit:string>")
    traced = chunks.withColumn("traces", trace_chunk("chunk", "roles", "faults", "after"))
    counted = {name: F.sum(F.regexp_count("faults", F.lit(letter))).cast("bigint").alias(name)
               for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
    parts = F.array_sort(F.collect_list(F.struct("chunk", "roles", "low", "high", "turns", "traces")))
    plans = traced.groupBy("conv_id").agg(*counted.values(), parts.alias("chunks"))
    return plans.select("conv_id", *counted, stitched("chunks").alias("plan")).select(
        "conv_id", "plan.gaps", *counted, "plan.illegal", "plan.cost", "plan.audit")


def _in_order(told: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation in one partition: its audit first, then its messages in order."""
    steps = told.withColumn("audit", F.lit(None).cast("string")).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return steps.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()).select(
        "conv_id", "audit", "role", "text")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the audits on the messages that follow them."""
    conv, edits, left, state, position = None, iter(""), 0, 0, 0
    for batch in batches:
        out: list[tuple] = []
        for next_conv, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                # Messages added at the very end have no message to wait for.
                conv, edits, left, state, position = next_conv, iter(audit), len(audit.rstrip(INSERT)), 0, 0
                continue
            for edit in edits:
                left -= 1
                if edit != DELETE:
                    state = KEPT[state, role[0]] if edit == KEEP else ADDED[state]
                    out.append((conv, position, role if edit == KEEP else ROLES[state], "" if edit == INSERT else text))
                    position += 1
                if edit != INSERT and left:
                    break
        types = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string())
        columns = zip(*out) if out else ([], [], [], [])
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ``role:text`` lines of repaired conversations that follow each other."""
    conv, running, kind = None, None, None
    for batch in batches:
        done, kind = [], batch.schema.field(0).type
        for next_conv, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if position == 0:
                done += [(conv, running.hexdigest())] if running else []
                conv, running = next_conv, hashlib.sha256()
            running.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield pa.record_batch([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["_conv", "sha256"])
    if running:
        yield pa.record_batch([pa.array([conv], kind), pa.array([running.hexdigest()])], ["_conv", "sha256"])


def repaired_messages(told: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, ``position`` from 0, role and text.

    Every conversation streams through one task in order; no more than a batch of
    texts is held.
    """
    conv_type = told.schema["conv_id"].dataType.simpleString()
    return _in_order(told, plans).mapInArrow(_repair, f"conv_id {conv_type}, position bigint, role string, text string")


def conversation_repairs(conversations: DataFrame, chunk_size: int = MESSAGES_PER_CHUNK) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, a digest of the repaired conversation (of nothing, if none is left)."""
    told = messages(conversations)
    plans = materialized(repair_plans(told, chunk_size))
    conv_type = told.schema["conv_id"].dataType.simpleString()
    digests = _in_order(told, plans).mapInArrow(lambda rows: _digest(_repair(rows)), f"_conv {conv_type}, sha256 string")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
