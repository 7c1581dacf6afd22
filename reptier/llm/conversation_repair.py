"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given the other role, deleted or inserted; each edit has a price,
and blank or repeated turns must go.

A conversation is a sequence of signs, one per turn, for its role and fault. Few sequences are
different, and they share most of their parts, so each distinct one is solved once: Re-Pair replaces
the commonest pair of neighbours by a new sign until no pair repeats, and every sign gets one table
of what it costs to pass from one state of the conversation to another. The table of a pair is the
min-plus product of its halves, whichever conversations it occurs in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Turns of so many consecutive numbers are put in order together.
TURNS_IN_BLOCK = 4096
#: Signs of a turn: the initial of its role (o: any other), in upper case where it is cut off, and
#: digits for the turns that must go: blank ones 0-3 and repeated ones 4-7, by the same initials.
ROLES = "suao"

#: Where a conversation can stand: at its start, after the system, the user or the assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What comes next in each state, and the state it leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: Price and edits of passing from one state to another. The edits are a rope, a string or a pair of
#: ropes, which is spelled out only to decide a tie and at the very end.
Table = dict[tuple[int, int], tuple[int, object]]


def spelled(rope: object) -> str:
    parts, letters = [rope], []
    while parts:
        part = parts.pop()
        parts.extend(reversed(part)) if isinstance(part, tuple) else letters.append(part)
    return "".join(letters)


def cheapest(ways: list[tuple[int, object]]) -> tuple[int, object]:
    """The way of the lowest price; of equal ones the first in the order of ASCII. No way begins with
    all of another of the same price, so what follows later cannot change the choice."""
    lowest = min(price for price, _ in ways)
    ropes = [rope for price, rope in ways if price == lowest]
    return lowest, ropes[0] if len(ropes) == 1 else min(ropes, key=spelled)


def product(first: Table, second: Table) -> Table:
    """The table of two neighbours."""
    ways: dict[tuple[int, int], list] = {}
    for (start, middle), (price, rope) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                ways.setdefault((start, end), []).append((price + more, (rope, rest) if rope and rest else rope or rest))
    return {states: cheapest(found) for states, found in ways.items()}


#: Nothing, one or two inserted turns.
INSERTS: Table = {**{(state, state): (0, "") for state in range(4)},
                  **{(state, NEXT[state]): (INSERT, "I") for state in range(4)},
                  **{(state, ASSISTANT): (2 * INSERT, "II") for state in (START, SYSTEM)}}


def table_of(sign: str) -> Table:
    """The table of one turn, after any turns inserted before it."""
    edits: dict[tuple[int, int], tuple[int, object]] = {(state, state): (DELETE, "D") for state in range(4)}
    if not sign.isdigit():
        extra = CUT_OFF if sign.isupper() else 0
        edits |= {(state, NEXT[state]): (REROLE + extra, "R") for state in range(4)}
        role = ROLES.index(sign.lower())
        edits |= {(state, role + 1): (extra, "K") for state in range(4)
                  if role < 3 and (NEXT[state] == role + 1 or (state, role + 1) == (START, SYSTEM))}
    return product(INSERTS, edits)


def shared_tables(sequences: list[str]) -> list[Table]:
    """One table for each sequence, with Re-Pair over all of them.

    They are laid out in one array, a 0 between them. Each round replaces the commonest pair and works
    out the table of the new sign from those of its halves.
    """
    letters = sorted(set("".join(sequences)))
    tables: list[Table] = [{}, *map(table_of, letters)]
    numbers = {letter: number for number, letter in enumerate(letters, 1)}
    signs = np.array([numbers.get(c, 0) for c in "\n".join(sequences)], dtype=np.int64)
    while len(signs) > 1:
        inside = (signs[:-1] > 0) & (signs[1:] > 0)
        pairs, counts = np.unique((signs[:-1] << 32 | signs[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        pair = int(pairs[counts.argmax()])
        left, right = pair >> 32, pair & 0xFFFFFFFF
        places = np.flatnonzero((signs[:-1] == left) & (signs[1:] == right))
        if left == right:  # in a run of equal signs, take every other place
            run = np.cumsum(np.diff(places, prepend=-2) > 1)
            places = places[(np.arange(len(places)) - np.searchsorted(run, run)) % 2 == 0]
        signs[places] = len(tables)
        signs = np.delete(signs, places + 1)
        tables.append(product(tables[left], tables[right]))
    ends = np.flatnonzero(signs == 0)
    return [folded([tables[sign] for sign in part if sign]) for part in np.split(signs, ends)] if sequences else []


def folded(tables: list[Table]) -> Table:
    """The product of all tables in their order, by halves, so that ropes stay shallow."""
    while len(tables) > 1:
        tables = [product(*tables[i:i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
    return tables[0] if tables else INSERTS


def solved(sequence: str, table: Table) -> dict[str, object]:
    """What a conversation with these signs lacks, and its cheapest edits."""
    whole = product(table, INSERTS)
    cost, rope = cheapest([whole[START, end] for end in (START, ASSISTANT) if (START, end) in whole])
    count = Counter(sequence)
    initials = "".join(ROLES[int(c) % 4] if c.isdigit() else c.lower() for c in sequence)
    return {"signs": sequence, "blank": sum(count[c] for c in "0123"), "duplicate": sum(count[c] for c in "4567"),
            "truncated": sum(n for c, n in count.items() if c.isupper()),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": spelled(rope)}


SOLVED = "signs string, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequences = batch.column("signs").to_pylist()
        rows = [solved(*pair) for pair in zip(sequences, shared_tables(sequences))]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [(f.split()[0], pa.string() if "string" in f else pa.int64()) for f in SOLVED.split(", ")]))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with what puts them in order: by turn (nulls first), then by role and text; texts that
    agree in their first characters follow each other in the order of a digest."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.floor(F.col("turn") / TURNS_IN_BLOCK).alias("block"), "turn", role.alias("role"),
                        text.alias("text"), F.substring(text, 1, 32).alias("head"), F.md5(text).alias("digest"))


ORDER = ["turn", "role", "head", "digest"]


def sign_of(role: Column, text: Column) -> Column:
    """The sign of a turn that nothing repeats (see ``ROLES``)."""
    initial = F.substring(role, 1, 1)
    place = F.when(initial.isin(*ROLES[:3]), F.instr(F.lit(ROLES), initial)).otherwise(4)
    letter = F.substring(F.lit(ROLES), place, F.lit(1))
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), (place - 1).cast("string")) \
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.upper(letter)).otherwise(letter)


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per conversation.

    A turn is blank without a visible character, else a duplicate where the same role and text came
    before, else truncated if it does not end in ``.``, ``!`` or ``?``. ``gaps`` counts the turn numbers
    missing between the first and the last, ``illegal`` the neighbours whose roles cannot follow each
    other. ``audit`` has one letter per edit in order: K keeps a turn, R gives it the role user or
    assistant (2), D deletes it (3), I inserts an empty one (2); what stays truncated costs 1 more. Of
    equally cheap edits the first in the order of ASCII is taken.

    Null roles and texts count as empty. Conversations named in ``conversations`` (conv_id) but without
    turns get zeros and an empty audit. No text leaves the scan; a long conversation is put in order in
    blocks, and one task then holds one character for each of its turns, as its result does.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    again = (F.row_number().over(seen) > 1) & ~F.col("sign").isin("0", "1", "2", "3")
    signs = ordered_turns(turns).withColumn("sign", sign_of(F.col("role"), F.col("text"))).drop("text").select(
        "conv_id", "block", *ORDER, again.alias("again"), "sign") \
        .withColumn("sign", F.when(F.col("again"), (F.instr(F.lit(ROLES), F.lower("sign")) + 3).cast("string")).otherwise(F.col("sign")))
    # All turns of a block have a number or none has; equal turns differ in ``again`` alone.
    blocks = signs.groupBy("conv_id", "block").agg(
        in_order(F.coalesce("turn", F.lit(0)), "role", "head", "digest", "again", signs="sign").alias("signs"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers"))
    if conversations is not None:
        blocks = blocks.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = blocks.groupBy("conv_id").agg(
        in_order(F.col("block").isNotNull(), F.coalesce("block", F.lit(0)), signs="signs").alias("signs"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    plans = whole.select("signs").distinct().mapInArrow(solve, SOLVED)
    return whole.join(plans, "signs").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def in_order(*keys: Column | str, signs: str) -> Column:
    """The strings ``signs`` of a group, joined in the order of ``keys``; nulls are left out."""
    fields = [(F.col(key) if isinstance(key, str) else key).alias(f"key{i}") for i, key in enumerate(keys)]
    rows = F.array_sort(F.collect_list(F.struct(*fields, F.col(signs).alias("signs"))))
    return F.array_join(F.transform(rows, lambda row: row["signs"]), "")


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn, role, text), numbered from 0, by the ``plans`` of
    :func:`plan_repairs`. They come in order, all turns of a conversation in one partition.

    Each plan travels ahead of the turns of its conversation, and both pass by as a stream: a task holds
    one batch of turns, however long the conversation is.
    """
    rows = ordered_turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select("conv_id", "audit")
    stream = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), *ORDER).select("conv_id", "audit", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return stream.mapInArrow(apply_plans, f"conv_id {kind}, turn long, role string, text string")


def apply_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each plan over the turns behind it."""
    audit, edit, number, state = "", 0, 0, START
    for batch in batches:
        out = []
        for conversation, plan, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if plan is not None:
                audit, edit, number, state = plan, 0, 0, START
                edits = []
            else:
                edits = [(audit[edit], role, text)]
                edit += 1
            while audit[edit:edit + 1] == "I":
                edits.append(("I", "", ""))
                edit += 1
            for letter, role, text in edits:
                if letter != "D":
                    state = SYSTEM if letter == "K" and role[0] == "s" else NEXT[state]
                    out.append((conversation, number, role if letter == "K" else "user" if state == USER else "assistant", text))
                    number += 1
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([
            pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
            pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())], ["conv_id", "turn", "role", "text"])


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the ``role:text`` lines of each conversation, for the output of
    :func:`repair` as it comes: its partitions are read as a stream, without sorting them again."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for conversation, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if number == 0:
                    done.append((last, state))
                    last, state = conversation, sha256()
                state.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield digests(done)
        yield digests([(last, state)])

    def digests(done: list[tuple]) -> pa.RecordBatch:
        done = [(conversation, state.hexdigest()) for conversation, state in done if state]
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], conversation_type), pa.array([d for _, d in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    conversation = repaired.schema["conv_id"].dataType
    conversation_type = to_arrow_type(conversation)
    return repaired.mapInArrow(digest, f"conv_id {conversation.simpleString()}, repaired_sha256 string")
