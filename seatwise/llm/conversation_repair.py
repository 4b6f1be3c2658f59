"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Every conversation is reduced to a signature, one letter a
turn for its role and fault. Signatures are laid into an automaton from their
ends, so equal endings share their nodes; the cheapest way to go on is worked
out once for each node and grammar state and serves every conversation that
ends that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from seatwise.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
MUST_GO = "d"                # letter of a blank or repeated turn; other turns are s, u, a or x, truncated ones S, U, A or X
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MOVES = ({"s": AFTER_SYSTEM, "u": AFTER_USER}, {"u": AFTER_USER}, {"a": AFTER_ASSISTANT}, {"u": AFTER_USER})
EXPECTED = ("user", "user", "assistant", "user")     # the role that may be inserted or set in each state
EDITED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
WIDESPREAD = 1000            # a signature of over 1/WIDESPREAD of all conversations is joined by broadcast

Node = list[tuple[int, str]]     # for each grammar state: cost to the end and the first edit, D, I, K or R


def _with_inserts(node: Node) -> Node:
    for _ in MOVES:
        node = [min(best, (node[EDITED[state]][0] + INSERT_COST, "I")) for state, best in enumerate(node)]
    return node


NEVER = 1 << 60
END = _with_inserts([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def cheapest_edits(turn: str, rest: Node) -> Node:
    """The node of a signature that starts with ``turn`` and goes on as ``rest``; of equal costs the first letter wins."""
    node = []
    for state, moves in enumerate(MOVES):
        edits = [(rest[state][0] + DELETE_COST, "D")]
        if turn != MUST_GO:
            extra = TRUNCATED_COST if turn.isupper() else 0
            edits.append((rest[EDITED[state]][0] + extra + REROLE_COST, "R"))
            if turn.lower() in moves:
                edits.append((rest[moves[turn.lower()]][0] + extra, "K"))
        node.append(min(edits))
    return _with_inserts(node)


def _audit(backwards: str, path: list[Node]) -> str:
    edits, state, left = [], START, len(backwards)
    while edit := path[left][state][1]:
        edits.append(edit)
        if edit in "IR":
            state = EDITED[state]
        elif edit == "K":
            state = MOVES[state][backwards[left - 1].lower()]
        left -= edit != "I"
    return "".join(edits)


def cheapest_audits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature, which come backwards and sorted.

    Sorted like this, signatures with a common ending follow each other, so
    only the nodes of the current one are held and none is built twice.
    """
    path, last = [END], ""
    for backwards in signatures:
        shared = next((i for i, (a, b) in enumerate(zip(last, backwards)) if a != b), min(len(last), len(backwards)))
        del path[shared + 1:]
        for turn in backwards[shared:]:
            path.append(cheapest_edits(turn, path[-1]))
        last = backwards
        yield path[-1][START][0], _audit(backwards, path)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes = []

    def signatures():
        for batch in batches:
            sizes.append(batch)
            yield from batch.column(0).to_pylist()

    solved = cheapest_audits(signatures())
    for first in solved:
        batch = sizes.pop()
        found = [first, *(next(solved) for _ in range(batch.num_rows - 1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c for c, _ in found], pa.int64()),
                                          pa.array([a for _, a in found], pa.string())], ["backwards", "cost", "audit"])


def _turns(turns: DataFrame) -> DataFrame:
    """The columns read, with ``order``: by turn, nulls first; equal turns by role and the start of their text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(text))
    return turns.select("conv_id", role.alias("role"), text.alias("text"), "turn", F.struct(
        F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), role.alias("role"),
        F.left(text, F.lit(100)).alias("start"), digest.alias("digest")).alias("order"))


def _signed(turns: DataFrame) -> DataFrame:
    """One row per conversation: its counts of faults and its signature, read backwards."""
    ends = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.left("role", F.lit(1))
    rows = _turns(turns).select("conv_id", "turn", "order", initial.alias("initial"), ends.alias("ends"))
    walk = Window.partitionBy("conv_id").orderBy("order")
    same = Window.partitionBy("conv_id", "order.role", "order.digest").orderBy("order")
    rows = (rows.withColumn("copy", F.row_number().over(same)).withColumn("place", F.row_number().over(walk))
            .withColumn("before", F.lag("initial").over(walk)).withColumn("turn_before", F.lag("turn").over(walk)))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    fault = (F.when(F.col("ends") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("ends").isin(".", "!", "?"), "truncated"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
              .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    count = lambda condition: F.count_if(condition)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    signature = F.array_join(F.transform(F.reverse(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))),
                                         lambda turn: turn["letter"]), "")
    return rows.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
        signature.alias("backwards"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated``
    (no closing ``.``, ``!`` or ``?``) each turn's first fault; ``illegal``
    the neighbouring turns whose roles do not follow each other. ``audit``
    holds the edits in order: Keep, Delete, Rerole to the role expected, Insert an
    empty turn of it. Of equally cheap repairs the first in the alphabet is taken.

    Turns are read by number, nulls first, and turns of one number by role and
    text. Null roles and texts count as empty. A table without rows gives none.
    """
    signed = cut_lineage(_signed(turns))
    wanted = signed.groupBy("backwards").agg(F.count("*").alias("uses"))
    uses = signed.count()
    solved = cut_lineage(
        wanted.repartitionByRange("backwards").sortWithinPartitions("backwards").select("backwards")
        .mapInArrow(_solve, "backwards string, cost long, audit string").join(wanted, "backwards"))
    # At most WIDESPREAD signatures are that common; the others have no hot key.
    common = solved.where(F.col("uses") * WIDESPREAD > uses).drop("uses")
    rare = solved.where(F.col("uses") * WIDESPREAD <= uses).drop("uses")
    return (signed.join(F.broadcast(common), "backwards")
            .unionByName(signed.join(F.broadcast(common.select("backwards")), "backwards", "left_anti")
                         .join(rare, "backwards")).drop("backwards"))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of conversations that come one after another, each led by a row with its audit."""
    conv, edits, at, state, place = None, "", 0, START, 0

    def inserted(rows):
        nonlocal at, state, place
        while at < len(edits) and edits[at] == "I":
            rows.append((conv, place, EXPECTED[state], ""))
            at, state, place = at + 1, EDITED[state], place + 1

    for batch in batches:
        rows = []
        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                conv, edits, at, state, place = conv_id, audit, 0, START, 0
                inserted(rows)
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                rows.append((conv, place, EXPECTED[state] if edit == "R" else role, text))
                state, place = EDITED[state] if edit == "R" else MOVES[state][role[0]], place + 1
            inserted(rows)
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], ["conv_id", "place", "role", "text"])


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text) of ``turns`` after the edits of ``audits``.

    Both come from ``audit_conversations`` on the same rows. ``place`` counts
    from 0. Texts are shuffled once and streamed through their task in order, so a
    long conversation is never held as a whole. The rows of a conversation stay
    together and in order.
    """
    nothing = F.lit(None).cast("string")
    rows = _turns(turns).select("conv_id", nothing.alias("audit"), "role", "text", "order")
    lead = audits.select("conv_id", "audit", nothing.alias("role"), nothing.alias("text"),
                         F.lit(None).cast(rows.schema["order"].dataType).alias("order"))
    return (rows.unionByName(lead).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("order").asc_nulls_first())
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(_repair, "conv_id long, place long, role string, text string"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None

    def finished(done):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()),
                                           pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])

    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield finished(done)
    if digest:
        yield finished([(conv, digest.hexdigest())])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of every conversation that ``repair_conversations`` left turns in."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")


def no_turns_digest() -> Column:
    """The digest of a conversation without turns."""
    return F.sha2(F.lit("").cast("binary"), 256)
