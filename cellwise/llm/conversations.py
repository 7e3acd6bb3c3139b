"""Repair the structure of conversations: an optional system turn, then users and assistants in turns.

Each turn is kept, given another role, or deleted, and empty turns are inserted, at the least cost.
The least cost from a place to the conversation's end depends only on what stands before it, so four
costs per place settle all: Viterbi's algorithm, run backwards. Long conversations are cut into chunks
that run side by side. A chunk starts from the costs that a short look into the next one suggests. Then
each chunk whose next one came to other costs, constants aside, runs again, until none does. The edits
are traced forwards in the same way: chunks start in the likeliest state, and run again if it was wrong.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cellwise.llm.common import stage_table

#: Turns of one conversation that one task works on at a time.
CHUNK_TURNS = 65_536
LOOK_AHEAD = 64
KEEP, CHANGE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, CHANGE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # added for a truncated turn that stays

# States: what the conversation holds so far. It may end in NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (0, 10, 5, 0)  # least costs at the end, by state: the turns still to insert
# A turn is a letter: s, u, a or x by its role's initial, a capital if truncated, or one of these.
DEAD, END = "d", "$"
SPACE = r"\x20\x09-\x0D"


def wanted(state: int) -> int:
    return ASSISTANT if state == USER else USER


def edits(state: int, turn: str) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of a turn, those without insertions."""
    yield DELETE, COSTS[DELETE], state
    if turn != DEAD:
        more = TRUNCATED * turn.isupper()
        kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
        if kept == wanted(state) or (kept, state) == (SYSTEM, NOTHING):
            yield KEEP, more, kept
        yield CHANGE, COSTS[CHANGE] + more, wanted(state)


@lru_cache(maxsize=100_000)
def least_costs(turn: str, after: tuple) -> tuple:
    """Least costs before ``turn``, by state, given those after it."""
    if turn == END:
        return ENDS
    costs = [min(cost + after[to] for _, cost, to in edits(state, turn)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, COSTS[INSERT] + costs[wanted(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def before(turn: str, after: tuple) -> tuple:
    """As ``least_costs``, less the lowest of them: few such vectors exist, so most are remembered."""
    costs = least_costs(turn, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=100_000)
def best_edits(turn: str, after: tuple, state: int) -> tuple[str, int]:
    """The cheapest edits up to ``turn``, the first in ASCII order among equals, and the next state."""
    costs, made = least_costs(turn, after), ""
    while True:
        options = [(INSERT, COSTS[INSERT] + costs[wanted(state)], wanted(state))]
        if turn == END:
            if not costs[state]:
                return made, state
        else:
            options += [(edit, cost + after[to], to) for edit, cost, to in edits(state, turn)]
        edit, _, state = min(o for o in options if o[1] == costs[state])
        made += edit
        if edit != INSERT:
            return made, state


def run_back(turns: str, after: str) -> str:
    """The vector of costs before ``turns``, given that after them; vectors are written as letters."""
    costs = tuple(ord(c) - 65 for c in after)
    for turn in reversed(turns):
        costs = before(turn, costs)
    return "".join(chr(c + 65) for c in costs)


def trace(turns: str, after: str, state: int) -> tuple[int, str, str, int]:
    """(next state, edits, the edits without those of dead turns, their cost) from ``state`` on."""
    costs = [tuple(ord(c) - 65 for c in after)]
    for turn in reversed(turns):
        costs.append(before(turn, costs[-1]))
    costs.pop()
    made, cost = [], 0
    for turn in turns:
        own, state = best_edits(turn, costs.pop(), state)
        made.append(own)
        cost += sum(COSTS[edit] for edit in own) + TRUNCATED * (turn.isupper() and own[-1] != DELETE)
    live = "".join([own if turn != DEAD else own[:-1] for turn, own in zip(turns, made, strict=True)])
    return state, "".join(made), live, cost


def settled(chunks: DataFrame, start: str, end: str, backwards: bool, schema: str,
            run: Callable[[dict[str, list]], dict[str, list]], name: str) -> DataFrame:
    """``chunks`` with the columns of ``schema`` that ``run`` makes from the others.

    Each chunk starts from a guess in column ``start`` and comes to ``end``. Where the neighbour that the
    work comes from ended elsewhere, the chunk runs again from there, until all starts and ends agree.
    """
    added = [part.split()[0] for part in schema.split(", ")]
    plain = [c for c in chunks.columns if c not in added]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = run({c: batch.column(batch.schema.get_field_index(c)).to_pylist() for c in plain})
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(made[c]) for c in added)], [*plain, *added])

    types = ", ".join(f"{n} {t}" for n, t in chunks.select(plain).dtypes)
    again = lambda rows: rows.select(plain).mapInArrow(work, f"{types}, {schema}")
    order = F.desc("chunk") if backwards else F.asc("chunk")
    told = F.lag(end).over(Window.partitionBy("conv_id").orderBy(order))
    found, turn = stage_table(again(chunks), f"{name}_0"), 0
    while True:
        checked = found.withColumn("_told", F.coalesce(told, F.col(start)))
        wrong = checked.where(F.col("_told") != F.col(start))
        if wrong.isEmpty():
            return found
        turn += 1
        found = stage_table(checked.where(F.col("_told") == F.col(start)).drop("_told").unionByName(
            again(wrong.withColumn(start, F.col("_told")))), f"{name}_{turn}")


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, ``at`` (their order), ``initial`` and ``fault``.

    Turns are ordered by number, null first; those with one number by role and text. Equal rows are one
    with their number, so that many copies are never sorted.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(" "))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = (rows.select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")))
    rows = stage_table(rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(100)))
                       .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ordered_turns")
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("at").alias("at"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.isnull("first"), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    initial = F.left("role", F.lit(1))
    marked = rows.select("at", "conv_id", "turn", "copies", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                         "text").join(firsts.select("at", F.lit(True).alias("first")), "at", "left")
    return rows.select("at", "conv_id", "role", "text"), stage_table(
        marked.withColumn("fault", fault).drop("text", "first"), "marked_turns")


def as_chunks(marked: DataFrame, chunk_turns: int) -> DataFrame:
    """One row per conversation and chunk: its turns as letters, its counts, and a guess of the costs after it."""
    copy = F.lit(DEAD)
    own = F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.isnull("fault"), F.col("initial")).otherwise(copy)
    in_order = "listagg({}, '') within group (order by at)"
    dead = F.col("copies") - 1  # all copies but the first
    chunks = marked.withColumn("letters", F.concat(own, F.repeat(copy, dead.cast("int")))).groupBy(
        "conv_id", F.floor(F.col("at") / chunk_turns).alias("chunk")).agg(
        F.min("at").alias("at"), F.expr(in_order.format("letters")).alias("turns"),
        F.expr(in_order.format("initial")).alias("initials"), F.sum(dead).alias("repeats"),
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "duplicate", F.col("copies")).when(F.col("fault") == "blank", 0).otherwise(dead)).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"))
    by_chunk = Window.partitionBy("conv_id").orderBy("chunk")
    following = F.lead(F.left("turns", F.lit(LOOK_AHEAD))).over(by_chunk)
    initials = F.concat(F.coalesce(F.lag(F.right("initials", F.lit(1))).over(by_chunk), F.lit("")), "initials")
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)")) + F.col("repeats")
    return chunks.select("conv_id", "chunk", "at", "blank", "duplicate", "truncated", illegal.alias("illegal"),
                         F.concat("turns", F.when(F.isnull(following), END).otherwise("")).alias("turns"),
                         F.coalesce(following, F.lit("")).alias("ahead"))


def plan_repairs(rows: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """(texts, plans) of conversations ``rows`` (conv_id, turn, role, text).

    ``texts`` (conv_id, at, role, text) are the turns that may stay, in the order of ``at``; ``plans`` has
    a row for each chunk with its counts of faults, the edits of its turns, and their cost.
    """
    texts, marked = ordered_turns(rows)
    guess = F.lit("".join(chr(c + 65) for c in ENDS))
    chunks = stage_table(as_chunks(marked, chunk_turns), "chunks")

    def guess_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([run_back(a, e) for a, e in zip(batch["ahead"].to_pylist(), batch["after"].to_pylist(), strict=True)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("after"), "after", made)

    chunks = chunks.withColumn("after", guess)
    chunks = chunks.mapInArrow(guess_costs, chunks.schema).drop("ahead")
    chunks = settled(chunks, "after", "costs", True, "costs string", lambda own: {
        "costs": [run_back(t, a) for t, a in zip(own["turns"], own["after"], strict=True)]}, "costs")
    first = F.lag("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).isNull()
    likeliest = F.when(first, NOTHING).when(F.substring("costs", USER + 1, 1) == "A", USER).otherwise(ASSISTANT)

    def traced(own: dict[str, list]) -> dict[str, list]:
        made = [trace(*x) for x in zip(own["turns"], own["after"], own["state"], strict=True)]
        return dict(zip(("next_state", "audit", "plan", "cost"), map(list, zip(*made, strict=True)), strict=True))

    plans = settled(chunks.withColumn("state", likeliest.cast("long")), "state", "next_state", False,
                    "next_state long, audit string, plan string, cost long", traced, "edits")
    live = marked.where("fault is null or fault = 'truncated'").select("at")
    return texts.join(live, "at", "left_semi"), plans


def repaired(texts: DataFrame, plans: DataFrame, schema: str,
             function: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Rows that ``function`` makes of the repaired turns (conv_id, role, text), conversation by conversation.

    Before each conversation's turns comes one of its id alone. Turns stream through in order, so that
    memory doesn't follow the length of a conversation.
    """
    rows = texts.select("conv_id", "at", "role", "text", F.lit(None).cast("string").alias("plan")).unionByName(
        plans.select("conv_id", "at", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "plan"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("plan").desc_nulls_last())
    names, arrow = {USER: "user", ASSISTANT: "assistant"}, to_arrow_schema(T._parse_datatype_string(schema))

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        own, state, plan = object(), NOTHING, iter("")
        for batch in batches:
            for conv_id, _, role, text, next_plan in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if next_plan is not None:
                    for _ in plan:  # insertions after the last turn
                        state = wanted(state)
                        yield own, names[state], ""
                    plan = iter(next_plan)
                    if conv_id != own:
                        own, state = conv_id, NOTHING
                        yield own, None, None
                    continue
                while (edit := next(plan)) == INSERT:
                    state = wanted(state)
                    yield own, names[state], ""
                if edit == KEEP:
                    state = SYSTEM if role[0] == "s" else wanted(state)
                    yield own, role, text
                elif edit == CHANGE:
                    state = wanted(state)
                    yield own, names[state], text
        for _ in plan:
            state = wanted(state)
            yield own, names[state], ""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        for row in function(turns(batches)):
            held.append(row)
            size += 100 + sum(len(v) for v in row if isinstance(v, str))
            if size > 4_000_000:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return rows.mapInArrow(work, schema)


def repaired_turns(texts: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, turns numbered from 0."""
    def numbered(turns: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, role, text in turns:
            if role is None:
                turn = 0
            else:
                yield conv_id, turn, role, text
                turn += 1

    return repaired(texts, plans, f"conv_id {dict(texts.dtypes)['conv_id']}, turn long, role string, text string", numbered)


def repaired_digests(texts: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the repaired turns, written as ``role:text`` and joined by line ends."""
    def digests(turns: Iterator[tuple]) -> Iterator[tuple]:
        own, digest, between = None, None, b""
        for conv_id, role, text in turns:
            if role is None:
                if digest:
                    yield own, digest.hexdigest()
                own, digest, between = conv_id, hashlib.sha256(), b""
            else:
                digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                between = b"\n"
        if digest:
            yield own, digest.hexdigest()

    return repaired(texts, plans, f"conv_id {dict(texts.dtypes)['conv_id']}, repaired_sha256 string", digests)


def repair_report(rows: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """For each conversation of ``rows`` (conv_id, turn, role, text) its faults and cheapest repair.

    gaps: numbers missing between the least and the largest turn. blank, duplicate, truncated: turns whose
    first fault is that they hold only white space, repeat the role and text of an earlier turn, or don't
    end in ``.``, ``!`` or ``?``. illegal: neighbours whose roles don't follow each other. cost and audit:
    the edits' cost and initials (keep, rerole, delete, insert), the first in ASCII order of the cheapest.
    repaired_sha256: digest of the result. A null role is a space, a null text empty. Other columns are ignored.
    """
    texts, plans = plan_repairs(rows, chunk_turns)
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    counts = plans.groupBy("conv_id").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.expr("listagg(audit, '') within group (order by chunk)").alias("audit"))
    return (counts.join(turns, "conv_id").join(repaired_digests(texts, plans), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
