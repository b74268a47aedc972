"""Cheapest repair of conversations whose messages got lost, repeated, cut short or mislabelled.

A repaired conversation is empty, or an optional system message followed by one or more pairs of a user
and an assistant message. Keeping a message costs nothing, giving it the role user or assistant 2,
deleting it 3 and inserting an empty message 2. Blank and repeated messages must go; a message cut short
costs 1 unless it goes. Of equally cheap repairs the one whose edits, written D, I, K (keep) and R (new
role), come first in the alphabet is taken.

What the rest of a conversation costs depends only on which message came last, so it is a vector of four
numbers, and less its smallest number it is one of a few vectors. Tables hold what each block of three
messages makes of each vector. Costs are looked up from the end of a conversation to its start. The edits
follow from start to end: a block's own vectors are worked out backward from its right edge, and the first
letter that keeps to the cheapest cost is taken.

A conversation of any length is split into segments. Each is summed up for every vector and every last
message it may meet, the short summaries are joined up, and then all segments are traced on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 12
BLOCK = 3
WHITE_SPACE = " \t\n\v\f\r"

NEW_ROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

# What came last: nothing, system, user, assistant. KEEP says what may follow, by the first letter of the
# role, and FILL what follows when the repair chooses the role itself.
KEEP = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FILL = [2, 2, 3, 2]
AT_END = (0, 4, 2, 0)

# A message is coded as 4 * place of its role's initial in INITIALS + place of its fault in FAULTS.
INITIALS = ["s", "u", "a", "other"]
FAULTS = ["none", "truncated", "blank", "duplicate"]
FOLLOWS = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], dtype=bool)
# Symbols of the tables: 0 fills up a block, 1 must be deleted, the others are initials, whole or cut short.
SYMBOLS = 10
SYMBOL_OF_CODE = np.array([1 if code % 4 > 1 else 2 + code // 4 * 2 + code % 4 for code in range(16)])


def options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one message in alphabetical order: letter, cost and what came last after it."""
    yield "D", DELETE, state
    if symbol > 1:
        short = CUT_SHORT * (symbol % 2)
        initial = INITIALS[(symbol - 2) // 2]
        if initial in KEEP[state]:
            yield "K", short, KEEP[state][initial]
        yield "R", NEW_ROLE + short, FILL[state]


def costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from before a message to the end, by what came last, given the costs after it."""
    if symbol == 0:
        return after
    costs = [min(cost + after[then] for _, cost, then in options(symbol, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FILL[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def edits_of(symbol: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits up to and with one message, and what came last then. Letters of assistant messages that
    are inserted or get that role are small."""
    letters = ""
    if symbol == 0:
        return letters, state
    before = costs_before(symbol, after)
    while True:
        chosen = [(letter, then) for letter, cost, then in options(symbol, state) if cost + after[then] == before[state]]
        fill = FILL[state]
        if INSERT + before[fill] == before[state] and (not chosen or chosen[0][0] > "I"):
            letters, state = letters + ("i" if fill == 3 else "I"), fill
            continue
        letter, then = chosen[0]
        return letters + ("r" if letter == "R" and then == 3 else letter), then


class BlockTables:
    """What a block of messages makes of each cost vector to its right.

    ``left`` is the vector to its left, ``cost`` what was taken off that one, ``last`` the kind of message
    that the repaired block ends with, by the kind before it.
    """

    def __init__(self):
        self.vectors = [AT_END]
        steps = []
        for vector in self.vectors:
            for symbol in range(SYMBOLS):
                costs = costs_before(symbol, vector)
                normal = tuple(cost - min(costs) for cost in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                last = [edits_of(symbol, vector, state)[1] for state in range(4)]
                steps.append((self.vectors.index(normal), min(costs), last))
        shape = (len(self.vectors), SYMBOLS)
        self.left_of_one = np.array([left for left, _, _ in steps]).reshape(shape).T
        cost_of_one = np.array([cost for _, cost, _ in steps]).reshape(shape).T
        last_of_one = np.array([last for _, _, last in steps]).reshape(*shape, 4).transpose(1, 0, 2)
        self.left, self.cost, self.last = self.left_of_one, cost_of_one, last_of_one
        symbols, vectors = np.ogrid[:SYMBOLS, : len(self.vectors)]
        for _ in range(BLOCK - 1):
            between = self.left_of_one
            last = last_of_one[symbols[..., None], vectors[..., None], self.last[:, between]]
            self.cost = (self.cost[:, between] + cost_of_one).reshape(-1, len(self.vectors))
            self.left = self.left[:, between].reshape(-1, len(self.vectors))
            self.last = last.reshape(-1, len(self.vectors), 4)

    def blocks(self, codes: np.ndarray) -> np.ndarray:
        """The messages as block numbers, the last block filled up."""
        symbols = np.zeros(-(-len(codes) // BLOCK) * BLOCK, dtype=np.int64)
        symbols[: len(codes)] = SYMBOL_OF_CODE[codes]
        return symbols.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]

    def summary(self, codes: np.ndarray) -> dict[str, object]:
        """A segment for all vectors to its right and all kinds of message before it."""
        blocks = self.blocks(codes)
        vector, cost, passed = np.arange(len(self.vectors)), 0, []
        for block in blocks[::-1]:
            passed.append(vector)
            cost = cost + self.cost[block, vector]
            vector = self.left[block, vector]
        last = np.tile(np.arange(4), (len(self.vectors), 1))
        for block, right in zip(blocks, reversed(passed)):
            last = self.last[block, right[:, None], last]
        initials = codes // 4
        return {
            "left": vector.tolist(),
            "cost": cost.tolist(),
            "last": last.ravel().tolist(),
            "illegal": int((~FOLLOWS[initials[:-1], initials[1:]]).sum()),
            "first_initial": int(initials[0]),
            "last_initial": int(initials[-1]),
        }

    def join_up(self, segments: list[dict]) -> dict[str, object]:
        """Cost and unfitting neighbours of a conversation, and what each of its segments meets."""
        vector, cost, rights = 0, 0, []
        for segment in reversed(segments):
            rights.append(vector)
            cost += segment["cost"][vector]
            vector = segment["left"][vector]
        state, met = 0, []
        for segment, right in zip(segments, reversed(rights)):
            met.append({"first": segment["first"], "state": state, "vector": right, "ends": False})
            state = segment["last"][4 * right + state]
        met[-1]["ends"] = True
        gaps = sum(not FOLLOWS[a["last_initial"], b["first_initial"]] for a, b in zip(segments, segments[1:]))
        illegal = gaps + sum(segment["illegal"] for segment in segments)
        return {"cost": cost + self.vectors[vector][0], "illegal": illegal, "segments": met}

    @lru_cache(maxsize=1 << 16)
    def expand(self, block: int, right: int, state: int) -> tuple[str, int]:
        """The edits of one block and what came last after them."""
        symbols = [block // SYMBOLS**i % SYMBOLS for i in range(BLOCK)]
        rights = []
        for symbol in symbols:
            rights.append(right)
            right = self.left_of_one[symbol, right]
        letters = ""
        for symbol, after in zip(reversed(symbols), reversed(rights)):
            more, state = edits_of(symbol, self.vectors[after], state)
            letters += more
        return letters, state

    def trace(self, codes: np.ndarray, state: int, vector: int, ends: bool) -> str:
        """The edits of a segment, with the messages missing at the end if the conversation ends there."""
        blocks = self.blocks(codes)
        rights = []
        for block in blocks[::-1]:
            rights.append(vector)
            vector = self.left[block, vector]
        letters = []
        for block, right in zip(blocks.tolist(), reversed(rights)):
            more, state = self.expand(block, int(right), state)
            letters.append(more)
        while ends and AT_END[state]:
            state = FILL[state]
            letters.append("i" if state == 3 else "I")
        return "".join(letters)


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


SUMMARY = "struct<left array<int>, cost array<long>, last array<int>, illegal long, first_initial int, last_initial int>"
EDITS = "array<struct<message long, letter string>>"
SUMMARY_TYPE = pa.struct(
    [
        ("left", pa.list_(pa.int32())),
        ("cost", pa.list_(pa.int64())),
        ("last", pa.list_(pa.int32())),
        ("illegal", pa.int64()),
        ("first_initial", pa.int32()),
        ("last_initial", pa.int32()),
    ]
)
MET = "struct<cost long, illegal long, segments array<struct<first long, state int, vector int, ends boolean>>>"
MET_TYPE = pa.struct(
    [
        ("cost", pa.int64()),
        ("illegal", pa.int64()),
        (
            "segments",
            pa.list_(pa.struct([("first", pa.int64()), ("state", pa.int32()), ("vector", pa.int32()), ("ends", pa.bool_())])),
        ),
    ]
)


def _summaries(codes: pa.Array) -> pa.Array:
    return pa.array([tables().summary(np.array(row)) for row in codes.to_pylist()], SUMMARY_TYPE)


def _joined(segments: pa.Array) -> pa.Array:
    return pa.array([tables().join_up(row) for row in segments.to_pylist()], MET_TYPE)


def _traces(codes: pa.Array, met: pa.Array) -> pa.Array:
    """Every edit's letter, and the message of the segment that it changes or comes before."""
    rows = zip(codes.to_pylist(), met.to_pylist())
    traced = [tables().trace(np.array(row), at["state"], at["vector"], at["ends"]) for row, at in rows]
    letters = [np.frombuffer(row.encode(), dtype="S1") for row in traced]
    used = [~np.isin(row, [b"I", b"i"]) for row in letters]
    messages = [np.cumsum(row) - row for row in used]
    flat = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(messages), pa.int64()), pa.array(list("".join(traced)), pa.string())], ["message", "letter"]
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, traced)]), pa.int32()), flat)


def _code(role: Column, text: Column, repeated: Column) -> Column:
    """The message as the tables' rows know it; its first fault counts."""
    end = F.rtrim(text, F.lit(WHITE_SPACE))
    whole = F.substring(end, -1, 1).isin(".", "!", "?")
    fault = F.when(end == "", 2).when(repeated, 3).when(whole, 0).otherwise(1)
    initial = F.array_position(F.array(*map(F.lit, INITIALS[:3])), F.substring(role, 1, 1)).cast("int")
    return (F.when(initial > 0, initial - 1).otherwise(3) * 4 + fault).cast("int")


def repair_conversations(turns: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Find the faults of all conversations and repair them at the least cost.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text reads as one space. Messages follow
    their turn, nulls first, then role and text. Stored intermediate rows go below ``folder``.

    The first result has one row a conversation: ``conv_id``, ``gaps`` (turns missing between the first and
    the last, nulls aside), the messages that are ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (not ended by a full stop, exclamation or question mark), each counted for its first fault
    only, ``illegal`` (neighbours whose roles don't follow each other) and ``cost``. The second has one row
    an edit: ``conv_id``, ``place, step`` that give the order, ``edit``, and ``role`` and ``text`` after it.

    Long conversations are spread over many tasks. An empty table gives two empty results.
    """
    spark = turns.sparkSession
    read_as_space = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    turns.select("conv_id", "turn", *read_as_space).repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    ).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered")

    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    first = ordered.groupBy("conv_id", content.alias("content")).agg(F.min("place").alias("place"))
    coded = ordered.join(first.select("place", F.lit(True).alias("is_first")), "place", "left").select(
        "conv_id", "place", _code(F.col("role"), F.col("text"), F.col("is_first").isNull()).alias("code")
    )
    # Places count up within a task's rows, so a segment's rows lie next to each other.
    segments = coded.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS)).agg(
        F.min("place").alias("first"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda row: row["code"]).alias("codes"),
        *(F.count_if(F.col("code") % 4 == i).alias(fault) for i, fault in enumerate(FAULTS) if i),
    )
    segments.withColumn("summary", F.arrow_udf(_summaries, SUMMARY)("codes")).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    conversations = segments.groupBy("conv_id").agg(
        *(F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(F.struct("first", "summary.*"))).alias("summaries"),
    )
    conversations.withColumn("met", F.arrow_udf(_joined, MET)("summaries")).drop("summaries").write.parquet(f"{folder}/conversations")
    conversations = spark.read.parquet(f"{folder}/conversations")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    found = conversations.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "met.illegal", "met.cost"
    )

    met = conversations.select(F.explode("met.segments").alias("met")).select("met.first", "met")
    traces = F.arrow_udf(_traces, EDITS)("codes", "met")
    edits = segments.join(met, "first").select("conv_id", "first", F.posexplode(traces).alias("step", "edit"))
    return found, _with_texts(edits, ordered)


def _with_texts(edits: DataFrame, ordered: DataFrame) -> DataFrame:
    letter = F.col("edit.letter")
    edits = edits.select(
        "conv_id",
        (F.col("first") + F.col("edit.message")).alias("place"),
        "step",
        F.upper(letter).alias("edit"),
        F.when(letter.isin("I", "R"), "user").when(letter.isin("i", "r"), "assistant").alias("new_role"),
    )
    texts = ordered.select("place", "role", "text")
    inserted = F.col("edit") == "I"
    return edits.join(texts, "place", "left").select(
        "conv_id",
        "place",
        "step",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def repaired_digests(edits: DataFrame) -> DataFrame:
    """``conv_id, audit, repaired_sha256`` from the second result of ``repair_conversations``: the letters of
    all edits, and the SHA-256 of the repaired messages as ``role:text``, one a line.

    A digest needs its bytes in order, so one task reads each conversation. It streams the sorted messages
    and holds only a batch of them, and the audit.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [pa.array([conv_id], id_type), pa.array(["".join(audit)]), pa.array([sha.hexdigest()])]
            return pa.RecordBatch.from_arrays(values, names=["conv_id", "audit", "repaired_sha256"])

        conv_id = sha = id_type = None
        audit, done, separator = [], [], b""
        for batch in batches:
            id_type = batch.schema.field(0).type
            for now, edit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if sha is None or now != conv_id:
                    if sha is not None:
                        done.append(row())
                    conv_id, sha, audit, separator = now, hashlib.sha256(), [], b""
                audit.append(edit)
                if edit != "D":
                    sha.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if sha is not None:
            yield row()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    id_type = edits.schema["conv_id"].dataType.simpleString()
    columns = ordered.select("conv_id", "edit", "role", "text")
    return columns.mapInArrow(digest, f"conv_id {id_type}, audit string, repaired_sha256 string")
