"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns may be kept, given another role, deleted or inserted,
each at a price; every way to repair the first turns so that a certain role
comes last is an item, and an edit deduces one item from another.  An agenda
gives out items from the cheapest on, so the first way to reach an item is its
best one (Knuth's generalisation of Dijkstra's algorithm).

Long conversations are worked off in blocks of turns: each block is solved for
every role that may stand before it, and the solved blocks are edits of their
own on the level of the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.storage import stored

# What may follow: state -> {initial of the next role: new state}. 0 is the start, the others stand for s, u and a.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SOUND_ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
LEGAL_PAIRS = {"su", "ua", "au"}

# A turn is coded as one letter: its role's initial (o: any other) and its fault.
INITIALS, FAULTS = "suao", ["", "blank", "duplicate", "truncated"]
CODES = {chr(65 + i * len(FAULTS) + j): (initial, fault) for i, initial in enumerate(INITIALS) for j, fault in enumerate(FAULTS)}
# Turns of a block: two to this power.
BLOCK_BITS = 10
WHITE = r"[\x20\x09-\x0D]"

Edge = tuple[int, str, Hashable]


def lightest(start: Hashable, deduce: Callable[[Hashable], Iterable[Edge]], goal: Hashable = None) -> dict[Hashable, tuple[int, str]]:
    """Least (cost, edits) of every item up to the goal; ``deduce`` gives the cost, the edits and the item of each step.

    A step adds to the cost or to the edits, so no item gets better once it has
    been given out.  Ways of equal cost to one item cover the same turns, so none
    of them is the beginning of another and longer edits keep their order.
    """
    agenda, final = [(0, "", start)], {}
    while agenda and goal not in final:
        cost, edits, item = heappop(agenda)
        if item not in final:
            final[item] = cost, edits
            for more, letters, to in deduce(item):
                if to not in final:
                    heappush(agenda, (cost + more, edits + letters, to))
    return final


def turn_edits(codes: str, item: tuple[int, int]) -> Iterator[Edge]:
    """Edits after ``item`` (turns done, state): insert a turn, or keep, rerole or delete the next one."""
    done, state = item
    after = NEXT[state]
    for role in ROLES:
        if role in after:
            yield INSERT, "I", (done, after[role])
    if done == len(codes):
        return
    initial, fault = CODES[codes[done]]
    yield DELETE, "D", (done + 1, state)
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if initial in after:
        yield extra, "K", (done + 1, after[initial])
    for role in ROLES:
        if role in after and role != initial:
            yield REROLE + extra, "R", (done + 1, after[role])


@lru_cache(2_000)
def block_repairs(codes: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of the best repairs of a block."""
    found = []
    for before in NEXT:
        best = lightest((0, before), lambda item: turn_edits(codes, item))
        found += [(before, state, *best[done, state]) for done, state in best if done == len(codes)]
    return found


def repair(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Least (cost, edits) that make a conversation of solved blocks sound."""

    def deduce(item: tuple[int, int]) -> Iterator[Edge]:
        done, state = item
        if done < len(blocks):
            yield from ((cost, edits, (done + 1, after)) for before, after, cost, edits in blocks[done] if before == state)
        elif state in SOUND_ENDS:
            yield 0, "", (done + 1, 0)

    goal = len(blocks) + 1, 0
    return lightest((0, 0), deduce, goal)[goal]


def repaired_turns(edits: str, codes: str, places: Iterator[int]) -> list[tuple[int | None, str | None]]:
    """(place of the turn in the input, new role) of the turns after the edits; no place if inserted, no role if kept."""
    turns, state, coded = [], 0, iter(codes)
    for edit in edits:
        place, initial = (None, None) if edit == "I" else (next(places), CODES[next(coded)][0])
        if edit == "D":
            continue
        if edit != "K":
            initial = next(role for role in ROLES if role in NEXT[state])
        state = NEXT[state][initial]
        turns.append((place, None if edit == "K" else ROLES[initial]))
    return turns


def _mapped(rows: DataFrame, one: Callable[..., tuple], schema: T.StructType) -> DataFrame:
    """One output row per row, whose values a function gives for the input's values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape = to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = list(zip(*map(one, *(c.to_pylist() for c in part.columns))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, shape)], schema=shape)

    return rows.mapInArrow(run, schema)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns in the order of their conversations, each with its ``place``; turns of one conversation have adjoining places.

    Equal turn numbers are ordered by role and text.  Turns are dealt by order,
    so a very long conversation spreads over several partitions.
    """
    texts = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = F.col("turn").asc_nulls_first(), "role"
    dealt = texts.repartitionByRange("conv_id", *order, F.left("text", F.lit(50)))
    return stored(dealt.sortWithinPartitions("conv_id", *order, "text").withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_codes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` and ``code`` of numbered turns. A turn with role and text of an earlier one is a duplicate."""
    first = turns.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_new"))
    shown = F.right(F.regexp_replace("text", f"{WHITE}+$", ""), F.lit(1))
    facts = turns.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), shown.alias("last")).join(first, "place", "left")
    initial = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    fault = F.when(F.col("last") == "", 1).when(F.col("is_new").isNull(), 2).when(~F.col("last").isin(*".!?"), 3).otherwise(0)
    return facts.select("conv_id", "place", F.char(65 + len(FAULTS) * initial + fault).alias("code"))


def _solved(conv_id: object, blocks: list[dict]) -> tuple:
    """Faults and repair of one conversation."""
    codes = "".join(b["codes"] for b in blocks)
    initials, faults = zip(*map(CODES.__getitem__, codes))
    cost, edits = repair([[tuple(r.values()) for r in b["repairs"]] for b in blocks])
    places = chain.from_iterable(range(b["start"], b["start"] + len(b["codes"])) for b in blocks)
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials))
    return conv_id, *map(faults.count, FAULTS[1:]), illegal, cost, edits, repaired_turns(edits, codes, places)


def _with_key(key: T.StructField, others: str) -> T.StructType:
    return T.StructType([key, *T.StructType.fromDDL(others)])


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, ``cost``, ``audit`` (the edits' initials) and ``turns`` after repair of each conversation, from numbered turns."""
    parts = turn_codes(turns).groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", "code"))).alias("codes")
    )
    parts = parts.select("conv_id", "start", F.array_join("codes.code", "").alias("codes"))
    key = turns.schema["conv_id"]
    solved = _with_key(key, "start long, codes string, repairs array<struct<before:int,after:int,cost:long,edits:string>>")
    parts = _mapped(parts, lambda conv_id, start, codes: (conv_id, start, codes, block_repairs(codes)), solved)
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes", "repairs"))).alias("blocks"))
    counts = ", ".join(f"{name} long" for name in (*FAULTS[1:], "illegal", "cost"))
    return _mapped(whole, _solved, _with_key(key, f"{counts}, audit string, turns array<struct<place:long,role:string>>"))


def repaired_conversations(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of all turns after the repair; inserted ones have an empty text."""
    after = repairs.select("conv_id", F.posexplode("turns").alias("position", "t")).select("conv_id", "position", "t.*")
    source = turns.select("place", F.col("role").alias("_role"), "text")
    return after.join(source, "place", "left").select(
        "conv_id", "position", F.coalesce("role", "_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. Turns stream by in order; no conversation is held in memory."""
    key = turns.schema["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        def rows(ended: list[tuple]) -> pa.RecordBatch:
            ids, digests = zip(*ended)
            return pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(key.dataType)), pa.array(digests)], ["conv_id", "sha256"])

        current, digest = None, None
        for batch in batches:
            ended = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest:
                        ended.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if ended:
                yield rows(ended)
        if digest:
            yield rows([(current, digest.hexdigest())])

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    lines = dealt.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(run, _with_key(key, "sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each of the ``conversations``, of which some may have no turns left.

    Faults are missing turn numbers (``gaps``), blank, duplicate and truncated
    turns, and ``illegal`` neighbours.  A NULL role or text counts as one space,
    NULL turn numbers come first and are no gaps; conversations without turns
    have no faults and an empty repair; repeated rows are duplicates; other
    columns are ignored.  Texts of any length are read whole, but only their
    roles and faults reach the repair.
    """
    turns = numbered_turns(turns)
    repairs = stored(conversation_repairs(turns), "repairs")
    numbers = turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    digests = conversation_digests(repaired_conversations(turns, repairs))
    report = conversations.select("conv_id").distinct()
    for part in (numbers, repairs.drop("turns"), digests):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    counts = ["gaps", *FAULTS[1:], "illegal", "cost"]
    return report.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
