"""Validate raw INSERT batches and decide which ones a table accepts.

Rules, for batches applied in ascending batch_id, each all or nothing:

1. ``null_id``            a row has a null id, or the statement omits the id column;
2. ``duplicate_in_batch`` an id occurs twice in the batch;
3. ``existing_id``        an id is already in the table or in an earlier *accepted* batch;
4. ``bad_amount``         (orders) a non-null amount, trimmed of spaces, is not ``-?digits(.d{1,2})?``;
5. ``bad_timestamp``      a listed, non-null timestamp is not a real 'YYYY-MM-DD HH:MM:SS'
                          (or 'YYYY-MM-DDTHH:MM:SS') calendar time.

A rejected batch reports the first rule it breaks, in that order. Rows equal in (batch_id,
line_no) are copies of one row (a replayed statement) and count once.

Rule 3 makes acceptance sequential: whether batch 9 may take id 42 depends on whether batch 5,
which also holds 42, was accepted - which depends on batch 5's other ids. The decision is the
greedy one in batch_id order, computed here as a fixpoint in rounds that Spark runs in parallel:

* a *live* batch is accepted or still undecided; for every id, find the first live batch holding it;
* an undecided batch is rejected when, for one of its ids, that first batch is an accepted earlier one;
* it is accepted when it is the first live batch for every one of its ids.

Every round settles at least the lowest undecided batch, and in practice all batches whose
conflicts are settled, so the number of rounds is the length of the longest chain of conflicting
batches (one or two on real data). Each round is an aggregate by id and one by batch - no pairs of
batches are ever materialised - and its state (one row per batch) is checkpointed so lineage stays
short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_calendar_time
from ledgerlens.schemas import MONEY
from ledgerlens.session import require_checkpoint_dir

AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

REASONS = ["null_id", "duplicate_in_batch", "existing_id", "bad_amount", "bad_timestamp"]

ACCEPTED = "accepted"
REJECTED = "rejected"
UNDECIDED = "undecided"


@dataclass(frozen=True)
class InsertTarget:
    """How an INSERT batch maps onto a table."""

    name: str
    value_columns: tuple[str, ...]  # stored columns after id, in table order
    time_column: str  # takes the batch's sent_at when the statement omits it
    money_columns: tuple[str, ...]  # decimal literals written as text
    defaulted_flag: str  # output flag: the time column was omitted


CUSTOMERS = InsertTarget(
    name="customers",
    value_columns=("name", "email", "created_at"),
    time_column="created_at",
    money_columns=(),
    defaulted_flag="created_defaulted",
)

ORDERS = InsertTarget(
    name="orders",
    value_columns=("customer_id", "amount", "order_date", "status"),
    time_column="order_date",
    money_columns=("amount",),
    defaulted_flag="date_defaulted",
)


def _listed(column: str) -> Column:
    return F.array_contains(F.col("given"), F.lit(column))


def prepare_rows(inserts: DataFrame, target: InsertTarget) -> DataFrame:
    """One row per distinct (batch_id, line_no) with typed values and per-row rule flags.

    Omitted columns are null, except the time column, which takes sent_at. ``_bad_amount`` and
    ``_bad_time`` flag rows that break rules 4 and 5.
    """
    rows = inserts.dropDuplicates(["batch_id", "line_no"])
    out = [
        "batch_id",
        "line_no",
        F.when(_listed("id"), F.col("id")).alias("id"),
    ]
    bad_amount = F.lit(False)
    bad_time = F.lit(False)
    for c in target.value_columns:
        given = F.when(_listed(c), F.col(c))
        if c == target.time_column:
            parsed = parse_calendar_time(given)
            bad_time = given.isNotNull() & parsed.isNull()
            out.append(F.when(_listed(c), parsed).otherwise(F.col("sent_at")).alias(c))
        elif c in target.money_columns:
            text = F.trim(given)
            value = text.try_cast(MONEY)
            well_formed = text.rlike(AMOUNT_PATTERN) & value.isNotNull()
            bad_amount = bad_amount | (given.isNotNull() & ~F.coalesce(well_formed, F.lit(False)))
            out.append(F.when(well_formed, value).alias(c))
        else:
            out.append(given.alias(c))
    out += [
        (~_listed(target.time_column)).alias(target.defaulted_flag),
        F.coalesce(bad_amount, F.lit(False)).alias("_bad_amount"),
        F.coalesce(bad_time, F.lit(False)).alias("_bad_time"),
    ]
    return rows.select(*out)


def _batch_facts(rows: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Per batch: distinct rows and the first line breaking each rule that needs no other batch.

    One aggregate on (batch_id, id) - the null id is one group - then one on batch_id.
    """
    def first(cond: Column) -> Column:
        return F.min(F.when(cond, F.col("line_no")))

    per_id = rows.groupBy("batch_id", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").alias("line"),
        first(F.col("_bad_amount")).alias("amount_line"),
        first(F.col("_bad_time")).alias("time_line"),
    )
    # Ids of the batches that are already in the table. The table side is the large one; written
    # this way the (smaller) insert-id side can be broadcast when AQE measures it small.
    insert_ids = rows.where(F.col("id").isNotNull()).select("id").distinct()
    taken = existing_ids.select("id").join(insert_ids, "id", "inner").distinct()
    flagged = per_id.join(taken.withColumn("_in_table", F.lit(True)), "id", "left")
    return flagged.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.min(F.when(F.col("id").isNull(), F.col("line"))).alias("null_line"),
        F.min(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("line"))).alias("dup_line"),
        F.min(F.when(F.col("_in_table"), F.col("line"))).alias("table_line"),
        F.min("amount_line").alias("amount_line"),
        F.min("time_line").alias("time_line"),
    )


def _settle(candidate_pairs: DataFrame) -> DataFrame:
    """Greedy acceptance in batch_id order among batches that break no other rule.

    ``candidate_pairs``: (id, batch_id) of the undecided batches. Returns (batch_id) of the
    accepted ones. A batch none of whose ids is held by another batch is accepted at once; only
    batches sharing an id with another one (the contested ones, few in practice) go through the
    rounds, and only their shared ids matter there.
    """
    spark = candidate_pairs.sparkSession
    require_checkpoint_dir(spark)
    candidates = candidate_pairs.select("id", "batch_id")
    holders = candidates.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    shared_ids = holders.where(F.col("n") > 1).select("id")
    contested_pairs = candidates.join(shared_ids, "id", "left_semi")
    if contested_pairs.limit(1).count() == 0:
        return candidates.select("batch_id").distinct()
    pairs = contested_pairs.checkpoint(eager=True)
    contested = pairs.select("batch_id").distinct()
    free = candidates.select("batch_id").distinct().join(contested, "batch_id", "left_anti")
    state = contested.withColumn("status", F.lit(UNDECIDED)).checkpoint(eager=True)
    undecided = state.where(F.col("status") == UNDECIDED).count()
    while undecided > 0:
        live = pairs.join(state.where(F.col("status") != REJECTED), "batch_id")
        first_live = live.groupBy("id").agg(
            F.min(F.struct(F.col("batch_id").alias("b"), F.col("status").alias("s"))).alias("m")
        )
        open_pairs = pairs.join(state.where(F.col("status") == UNDECIDED).select("batch_id"), "batch_id")
        verdicts = (
            open_pairs.join(first_live, "id")
            .groupBy("batch_id")
            .agg(
                F.max((F.col("m.b") < F.col("batch_id")) & (F.col("m.s") == ACCEPTED)).alias("blocked"),
                F.max((F.col("m.b") < F.col("batch_id")) & (F.col("m.s") == UNDECIDED)).alias("waiting"),
            )
        )
        state = (
            state.join(verdicts, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("status") != UNDECIDED, F.col("status"))
                .when(F.col("blocked"), F.lit(REJECTED))
                .when(~F.col("waiting"), F.lit(ACCEPTED))
                .otherwise(F.lit(UNDECIDED))
                .alias("status"),
            )
            .checkpoint(eager=True)
        )
        remaining = state.where(F.col("status") == UNDECIDED).count()
        if remaining >= undecided:
            raise RuntimeError("batch acceptance made no progress in a round")
        undecided = remaining
    won = state.where(F.col("status") == ACCEPTED).select("batch_id").join(contested, "batch_id", "left_semi")
    return free.unionByName(won)


@dataclass
class BatchDecision:
    accepted_rows: DataFrame  # rows of newly accepted batches, in table layout plus batch_id and flag
    rejections: DataFrame  # (target, batch_id, reason, rows, first_line) of newly rejected batches


def decide(
    inserts: DataFrame,
    existing_ids: DataFrame,
    target: InsertTarget,
    prior_accepted: DataFrame | None = None,
    prior_rejected: DataFrame | None = None,
) -> BatchDecision:
    """Decide every batch of ``inserts`` against the table ids ``existing_ids``.

    ``prior_accepted`` holds (id, batch_id) of rows appended by earlier runs and
    ``prior_rejected`` the batch_id of batches rejected by earlier runs; batches already decided are
    not applied again, so a rerun or a replay arriving later changes nothing. Ids appended earlier
    count as table ids, so a batch arriving after a higher-numbered batch took one of its ids is
    rejected rather than appended twice.
    """
    spark = inserts.sparkSession
    rows = prepare_rows(inserts, target)
    if prior_accepted is None:
        prior_accepted = spark.createDataFrame([], "id bigint, batch_id bigint")
    prior_accepted = prior_accepted.select("id", "batch_id")
    decided = prior_accepted.select("batch_id")
    if prior_rejected is not None:
        decided = decided.unionByName(prior_rejected.select("batch_id"))
    rows = rows.join(decided.distinct(), "batch_id", "left_anti")

    # What the rules look at, stored once: each later step would otherwise parse the statements again.
    keys = rows.select("batch_id", "line_no", "id", "_bad_amount", "_bad_time").checkpoint(eager=True)

    # Rows appended by earlier runs are table rows now, whatever their batch_id. The scan of the table skips
    # all files and row groups outside the range of the new ids, which mostly lie above the stored ones.
    table_ids = existing_ids.select("id").unionByName(prior_accepted.select("id"))
    lowest, highest = keys.agg(F.min("id"), F.max("id")).first()
    table_ids = table_ids.where(F.lit(False) if lowest is None else F.col("id").between(lowest, highest))
    # One row per batch; checkpointed so the join against the table's ids runs once.
    facts = _batch_facts(keys, table_ids).checkpoint(eager=True)
    intrinsic_ok = (
        F.col("null_line").isNull()
        & F.col("dup_line").isNull()
        & F.col("table_line").isNull()
        & F.col("amount_line").isNull()
        & F.col("time_line").isNull()
    )
    candidates = facts.where(intrinsic_ok).select("batch_id")
    candidate_pairs = keys.join(candidates, "batch_id", "left_semi").select("id", "batch_id")
    newly_accepted = _settle(candidate_pairs).checkpoint(eager=True)

    # Ids held by accepted batches are unique across them, so this is a key lookup per id.
    holders = keys.join(newly_accepted, "batch_id", "left_semi").select("id", F.col("batch_id").alias("holder"))
    taken_earlier = (
        keys.where(F.col("id").isNotNull())
        .join(holders, "id")
        .where(F.col("holder") < F.col("batch_id"))
        .groupBy("batch_id")
        .agg(F.min("line_no").alias("earlier_line"))
    )
    judged = facts.join(taken_earlier, "batch_id", "left").join(
        newly_accepted.withColumn("_accepted", F.lit(True)), "batch_id", "left"
    )
    conflict_line = F.least(F.col("table_line"), F.col("earlier_line"))
    def why(label: str, line: Column) -> Column:
        return F.struct(F.lit(label).alias("r"), line.cast("int").alias("l"))

    reason = (
        F.when(F.col("null_line").isNotNull(), why("null_id", F.col("null_line")))
        .when(F.col("dup_line").isNotNull(), why("duplicate_in_batch", F.col("dup_line")))
        .when(conflict_line.isNotNull(), why("existing_id", conflict_line))
        .when(F.col("amount_line").isNotNull(), why("bad_amount", F.col("amount_line")))
        .when(F.col("time_line").isNotNull(), why("bad_timestamp", F.col("time_line")))
    )
    rejections = (
        judged.where(F.col("_accepted").isNull())
        .select("batch_id", "rows", reason.alias("why"))
        .select(
            F.lit(target.name).alias("target"),
            "batch_id",
            F.col("why.r").alias("reason"),
            F.col("rows").cast("long").alias("rows"),
            F.col("why.l").cast("int").alias("first_line"),
        )
    )
    accepted_rows = rows.join(newly_accepted, "batch_id", "left_semi").select(
        "id", *target.value_columns, "batch_id", target.defaulted_flag
    )
    return BatchDecision(accepted_rows=accepted_rows, rejections=rejections)
