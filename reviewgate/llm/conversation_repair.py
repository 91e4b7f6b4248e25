"""Conversations brought into the order (system) user, assistant, user, assistant, ...

The cheapest edits are chosen: keep a message (free), give it the role user
or assistant (1), delete it (2), or insert an empty message (5). Blank
messages and repeated ones (same role and text as an earlier message) must be
deleted; a truncated one, which does not end in ``.``, ``!`` or ``?``, costs 5 more
unless deleted. Among equally cheap repairs, the one whose edits have the
alphabetically least initials (D, I, K, R) is taken.

The least costs are found backwards, as a vector with one cost for each
state: nothing yet, after a system, a user or an assistant message. Long conversations
are cut into chunks, so that no task needs a whole one:

1. Every chunk is worked through from its end, as if the conversation ended there.
2. Fix-up passes compare this guess with the vector that the next chunk
   found. Where they differ by more than a constant, the chunk is worked through
   again, but only until the vectors from the old and the new guess differ by
   a constant. Passes end when no chunk's first vector changes.
3. The states at the chunks' borders are stitched from first to last, and
   every chunk traces its edits along the least costs.

Messages are taken by turn (null first), then by role and text. A null role or
text is read as an empty one. Messages without ``conv_id`` belong to no conversation
and are left out. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reviewgate.session import materialized

CHUNK_BITS = 12  # a chunk holds up to 2**12 messages
SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED_KEPT = 0, 1, 2, 5, 5

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)  # states; as the initial of a message, 0 stands for any other role
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the role that has to come next, unless it is a first system message
#: For each state, what it costs to end there, and the edits that do so.
AT_END = (0, 2 * INSERT, INSERT, 0)
LAST_EDITS = ((), ((USER, "I"), (ASSISTANT, "I")), ((ASSISTANT, "I"),), ())

Vector = tuple[int, ...]
#: What is done at one message in one state: (new role, edit) in order, their cost, and the state after it.
Edits = tuple[tuple[tuple[int, str], ...], int, int]


@lru_cache(maxsize=None)
def _step(code: int, after: Vector) -> tuple[Vector, tuple[Edits, ...]]:
    """The costs before a message, less the smallest, from those after it; and the best edits for each state.

    Few vectors occur, since only differences between states are kept.
    """
    initial, fault = divmod(code, 4)
    options = []
    for state in range(4):
        found = {"D": (DELETE, state)}
        if fault in (SOUND, TRUNCATED):
            extra = TRUNCATED_KEPT if fault == TRUNCATED else 0
            if initial == FOLLOWING[state] or (state == START and initial == SYSTEM):
                found["K"] = (KEEP + extra, initial)
            found["R"] = (REROLE + extra, FOLLOWING[state])
        options.append(found)
    cost = [min(price + after[to] for price, to in found.values()) for found in options]
    for state in (USER, ASSISTANT, SYSTEM, START):
        cost[state] = min(cost[state], INSERT + cost[FOLLOWING[state]])

    best = []
    for state in range(4):
        edits, paid, at = [], 0, state
        while True:
            ways = {k: price + after[to] for k, (price, to) in options[at].items()} | {"I": INSERT + cost[FOLLOWING[at]]}
            edit = min(k for k, total in ways.items() if total == cost[at])
            if edit != "I":
                price, to = options[at][edit]
                best.append(((*edits, (to if edit == "R" else 0, edit)), paid + price, to))
                break
            at, paid = FOLLOWING[at], paid + INSERT
            edits.append((at, "I"))
    least = min(cost)
    return tuple(c - least for c in cost), tuple(best)


def _before(codes: bytes, after: Vector) -> Vector:
    for code in reversed(codes):
        after = _step(code, after)[0]
    return after


def _corrected(codes: bytes, before: Vector, guess: Vector, after: Vector) -> Vector:
    """The vector before the chunk, once the one after it turns out to be ``after`` instead of ``guess``."""
    for code in reversed(codes):
        if guess == after:
            return before
        guess, after = _step(code, guess)[0], _step(code, after)[0]
    return before if guess == after else after


def _choices(codes: bytes, after: Vector) -> list[tuple[Edits, ...]]:
    """The best edits at each message of a chunk, for each state."""
    found = []
    for code in reversed(codes):
        after, edits = _step(code, after)
        found.append(edits)
    return found[::-1]


def _vector(column: pa.Array) -> list[Vector]:
    return [tuple(v) if v else v for v in column.to_pylist()]


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (conversation, chunk, items): one code for each message, and the vector before the chunk.

    An item is the message's place in the chunk times 32, plus 1 and its code,
    or plus 0 for a message that is the first one with its role and text.
    """
    for batch in batches:
        starts, codes, vectors = [], [], []
        for items in batch.column(2).to_pylist():
            firsts = {x >> 5 for x in items if not x & 31}
            own = [x for x in items if x & 31]
            found = bytes((c & ~3) | DUPLICATE if c & 3 != BLANK and x >> 5 not in firsts else c
                          for x in own for c in [(x & 31) - 1])
            starts.append(own[0] >> 5)
            codes.append(found)
            vectors.append(list(_before(found, AT_END)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(starts, pa.int64()), pa.array(codes, pa.binary()),
             pa.array([list(AT_END)] * len(codes), pa.list_(pa.int32())), pa.array(vectors, pa.list_(pa.int32()))],
            names=["conv_id", "chunk", "start", "codes", "after", "before"])


@F.arrow_udf(ArrayType(IntegerType()))
def _fixed_up(codes: pa.Array, before: pa.Array, guess: pa.Array, after: pa.Array) -> pa.Array:
    rows = zip(codes.to_pylist(), _vector(before), _vector(guess), _vector(after))
    return pa.array([list(b if a is None else _corrected(c, b, g, a)) for c, b, g, a in rows], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _end_states(codes: pa.Array, after: pa.Array) -> pa.Array:
    """The state after a chunk for each state before it."""
    out = []
    for own, vector in zip(codes.to_pylist(), _vector(after)):
        states = list(range(4))
        for edits in _choices(own, vector):
            states = [edits[s][2] for s in states]
        out.append(states)
    return pa.array(out, pa.list_(pa.int32()))


def _stitched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (conversation, chunk, end states, last initial) in order:
    the state and the initial before each chunk."""
    conversation, state, initial = None, START, None
    for batch in batches:
        states, initials = [], []
        for conv, ends, last in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            if conv != conversation:
                conversation, state, initial = conv, START, None
            states.append(state)
            initials.append(initial)
            state, initial = ends[state], last
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(states, pa.int32()), pa.array(initials, pa.int32())],
                                         names=["conv_id", "chunk", "state", "initial"])


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (conversation, chunk, first place, codes, vector after it,
    whether it is the last one, state, initial before it): edits and counts."""
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    edit = pa.struct([("place", pa.int64()), ("edit", pa.string()), ("role", pa.string())])
    for batch in batches:
        edits, counts = [], []
        columns = [c.to_pylist() for c in batch.columns[2:]]
        for place, codes, after, last, state, initial in zip(*columns):
            own, cost, illegal = [], 0, 0
            for at, (code, choice) in enumerate(zip(codes, _choices(codes, tuple(after))), place):
                illegal += initial is not None and (initial, code >> 2) not in legal
                initial = code >> 2
                done, paid, state = choice[state]
                cost += paid
                own += [{"place": at, "edit": e, "role": ROLES.get(role)} for role, e in done]
            if last:
                cost += AT_END[state]
                own += [{"place": place + len(codes) - 1, "edit": e, "role": ROLES[role]} for role, e in LAST_EDITS[state]]
            faults = [c & 3 for c in codes]
            edits.append(own)
            counts.append([faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, cost])
        found = [pa.array(c, pa.int64()) for c in zip(*counts)] or [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(edits, pa.list_(edit)), *found],
                                         names=["conv_id", "chunk", "edits", "blank", "duplicate", "truncated", "illegal", "cost"])


def in_order(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with a ``place`` that ascends by conversation and turn.

    Sorted in ranges, so that a long conversation is spread over several tasks. Within a
    range, places are consecutive numbers.
    """
    rows = messages.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 16))
    return materialized(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()))


def plan_repairs(ordered: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """For each chunk of a conversation its ``edits`` in order, their ``cost``, and how many
    messages are ``blank``, ``duplicate`` or ``truncated`` or come after an ``illegal`` role.

    ``ordered`` is a result of ``in_order``. An edit names the place of its message
    (that of the next or last one, if inserted) and the new role, if any.
    """
    kind = ordered.schema["conv_id"].dataType.simpleString()
    ending = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(ending == "", BLANK).when(F.right(ending, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    within = F.col("place").bitwiseAND(F.lit((1 << chunk_bits) - 1)).cast("int") * 32
    codes = ordered.select("conv_id", "place", (within + 1 + initial * 4 + fault).alias("item"))
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("conv_id", "place", within.alias("item"))
    items = (codes.unionByName(firsts).groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
             .agg(F.sort_array(F.collect_list("item")).alias("items")))
    chunks = materialized(items.mapInArrow(
        _chunked, f"conv_id {kind}, chunk bigint, start bigint, codes binary, after array<int>, before array<int>"))

    order = Window.partitionBy("conv_id").orderBy("chunk")
    changed = True
    while changed:
        following = chunks.select("conv_id", "chunk", F.lead("before").over(order).alias("found"))
        fixed = chunks.join(following, ["conv_id", "chunk"]).withColumn("fixed", _fixed_up("codes", "before", "after", "found"))
        chunks = materialized(fixed.select(
            "conv_id", "chunk", "start", "codes", F.coalesce("found", "after").alias("after"), F.col("fixed").alias("before"),
            F.col("found").isNull().alias("last"), (F.col("fixed") != F.col("before")).alias("changed")))
        changed = not chunks.where("changed").isEmpty()

    last = F.shiftright(F.ascii(F.substring("codes", -1, 1).cast("string")), 2)
    ends = chunks.select("conv_id", "chunk", _end_states("codes", "after").alias("ends"), last.alias("initial"))
    starts = (ends.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
              .mapInArrow(_stitched, f"conv_id {kind}, chunk bigint, state int, initial int"))
    first = F.shiftleft("chunk", chunk_bits) + F.col("start")
    return materialized(chunks.join(starts, ["conv_id", "chunk"])
                        .select("conv_id", "chunk", first, "codes", "after", "last", "state", "initial").mapInArrow(
        _traced, f"conv_id {kind}, chunk bigint, edits array<struct<place: bigint, edit: string, role: string>>, "
                 "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"))


def repaired(ordered: DataFrame, plan: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: conv_id, place and step (their order), edit, role and text."""
    edits = (plan.select("conv_id", F.posexplode("edits").alias("step", "edit"))
             .select("conv_id", "step", "edit.place", "edit.edit", F.col("edit.role").alias("new_role")).where("edit != 'D'"))
    inserted = F.col("edit") == "I"
    return edits.join(ordered.select("place", "role", "text"), "place").select(
        "conv_id", "place", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of (conversation, line) in order: the SHA-256 of each conversation's lines."""
    conversation, digest, kind = None, None, None
    for batch in batches:
        done, kind = [], batch.schema.field(0).type
        for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if digest is None or conv != conversation:
                if digest is not None:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield _pairs(done, kind)
    if digest is not None:
        yield _pairs([(conversation, digest.hexdigest())], kind)


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])


def repair_report(messages: DataFrame) -> DataFrame:
    """One row for each conversation: missing turns (``gaps``), faults, the cost
    of the repair, its edits' initials (``audit``) and a digest of the repaired ``role:text`` lines."""
    ordered = in_order(messages)
    plan = plan_repairs(ordered)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    letters = F.struct("chunk", F.array_join("edits.edit", "").alias("letters"))
    sums = plan.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts],
                                       F.array_join(F.sort_array(F.collect_list(letters))["letters"], "").alias("audit"))
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).cast("bigint").alias("gaps"))
    lines = repaired(ordered, plan).select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "place", "step")
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
               .mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string"))
    return gaps.join(sums, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", *counts, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
