"""Patterns in the ledger that mark subscriptions, account testing and money mules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    median,
    nullif,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.payments import (
    MONEY_TOLERANCE,
    sum_amounts,
    all_not_null,
    is_fraud,
    amounts_match,
    type_group,
)
from tillwatch.functions.periods import DAY, hour_of_day, step_as_long
from tillwatch.operators.joins import salted_left_join
from tillwatch.operators.running import with_previous_row
from tillwatch.operators.velocity import account_entries
from tillwatch.schema import BALANCES
from tillwatch.sources.scratch import stage

TILE_ROWS = 2048


def hour_of_day_profile(payments: DataFrame) -> DataFrame:
    """Volume and fraud rate per hour of day and type, plus a row ``ALL`` for each hour."""
    dated = payments.filter(all_not_null("step")).withColumns(
        {"hour_of_day": hour_of_day(), "type_group": type_group()}
    )
    by_type = dated.groupBy("hour_of_day", "type_group").agg(
        count("*").alias("n"),
        count("isFraud").alias("labelled"),
        count_if(is_fraud()).alias("frauds"),
        sum_amounts().alias("amount_sum"),
    )
    return (
        by_type.withColumn("type_group", explode(array("type_group", lit("ALL"))))
        .groupBy("hour_of_day", "type_group")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "labelled", "frauds")),
            try_divide(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"),
            F.sum("amount_sum").alias("amount_sum"),
        )
    )


def detect_subscriptions(payments: DataFrame, min_hours: int = 3) -> DataFrame:
    """Sender and receiver pairs with charges in ``min_hours`` distinct hours, with their rhythm and price changes."""
    pair = ["nameOrig", "nameDest"]
    charges = payments.filter(
        (col("type") == "PAYMENT") & all_not_null(*pair, "step", "amount")
    )
    in_order = with_previous_row(
        charges, [col("step"), col("txn_id")], ["step", "amount"], by=pair
    )
    gap = nullif(step_as_long() - col("previous.step"), lit(0))
    return (
        in_order.groupBy(*pair)
        .agg(
            count("*").alias("charges"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            # The median keeps a count per distinct gap, and distinct gaps add up to no more than the ledger's span.
            median(gap).alias("median_gap"),
            max_by("amount", struct("step", "txn_id")).alias("last_amount"),
            count_if(col("amount") != col("previous.amount")).alias("price_changes"),
            count(gap).alias("gaps"),
        )
        .filter(col("gaps") + 1 >= min_hours)
        .drop("gaps")
    )


def with_run_start(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Add ``run_start`` to spans of ``first_step`` and ``last_step``; spans at most ``max_gap`` apart share a run.

    Give it hourly totals or earlier runs rather than payments, so that a key's window stays small.
    """
    in_order = Window.partitionBy(key).orderBy("first_step", "last_step")
    reach = F.max(step_as_long("last_step") + max_gap).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = spans.withColumn(
        "run_start",
        when(reach.isNull() | (col("first_step") > reach), col("first_step")),
    )
    return opened.withColumn("run_start", F.max("run_start").over(in_order))


def micro_payment_bursts(
    payments: DataFrame,
    max_amount: float = 3.0,
    max_gap: int = 2,
    min_payments: int = 3,
) -> DataFrame:
    """Runs of tiny payments from one sender in quick succession, the mark of testing a stolen account."""
    micro = payments.filter(
        (col("amount") > 0)
        & (col("amount") <= max_amount)
        & all_not_null("nameOrig", "step")
    )
    hours = micro.select("nameOrig", "step").distinct()
    spans = hours.withColumns({"first_step": col("step"), "last_step": col("step")})
    runs = with_run_start(spans, "nameOrig", max_gap).select(
        "nameOrig", "step", col("run_start").alias("first_step")
    )
    return (
        salted_left_join(micro, runs, ["nameOrig", "step"], spread_by="txn_id")
        .groupBy("nameOrig", "first_step")
        .agg(
            F.max("step").alias("last_step"),
            count("*").alias("n"),
            count_distinct("nameDest").alias("receivers"),
            count_if(is_fraud()).alias("frauds"),
            F.sum("amount").alias("amount_sum"),
        )
        .filter(col("n") >= min_payments)
    )


def balance_breaks(payments: DataFrame) -> DataFrame:
    """Entries whose opening balance does not continue the closing balance of the account's previous entry."""
    sent = col("side") == "orig"
    entries = (
        account_entries(payments, "txn_id", "step", *BALANCES)
        .filter(all_not_null("account", "step"))
        .withColumns(
            {
                "opening": when(sent, col("oldbalanceOrg")).otherwise(
                    col("oldbalanceDest")
                ),
                "closing": when(sent, col("newbalanceOrig")).otherwise(
                    col("newbalanceDest")
                ),
            }
        )
    )
    in_order = with_previous_row(
        entries,
        [col("step"), col("txn_id"), ~sent],
        ["txn_id", "closing"],
        by=["account"],
    )
    return in_order.select(
        "txn_id",
        "side",
        "account",
        "step",
        col("previous.txn_id").alias("previous_txn_id"),
        (col("opening") - col("previous.closing")).alias("gap"),
    ).filter(F.abs("gap") > MONEY_TOLERANCE)


def transfer_cash_out_pairs(
    payments: DataFrame, max_hours: int = DAY, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Transfers paired with the cash-outs in which their receiver withdraws the same amount soon after.

    The two meet in cells of one account, one waiting time and one tolerance. A payment that no hour and amount in the
    other side's range could match drops out first. What remains of a crowded cell is cut into tiles of about
    ``tile_rows`` rows from each side, and every tile is a join key of its own.
    """
    cell = ["account", "time_cell", "amount_cell"]

    def legs(kind: str, account: str) -> DataFrame:
        complete = payments.filter(
            (col("type") == kind) & all_not_null(account, "step", "amount")
        )
        return complete.select(
            "txn_id", col(account).alias("account"), step_as_long(), "amount"
        )

    def time_cell(step: Column) -> Column:
        return floor(step / (max_hours + 1))

    def amount_cell(amount: Column) -> Column:
        return floor(amount / MONEY_TOLERANCE)

    # The margin is a little wider than the tolerance so that rounding at a cell's edge cannot hide a match.
    near_amounts = [
        col("amount") + MONEY_TOLERANCE * offset
        for offset in (-1.001, -0.5, 0, 0.5, 1.001)
    ]
    step, amount = col("step"), col("amount")
    sent = (
        legs("TRANSFER", "nameDest")
        .withColumn(
            "time_cell", explode(sequence(time_cell(step), time_cell(step + max_hours)))
        )
        .withColumn(
            "amount_cell",
            explode(array_distinct(array(*map(amount_cell, near_amounts)))),
        )
    )
    own_cell = {"time_cell": time_cell(step), "amount_cell": amount_cell(amount)}
    cashed = legs("CASH_OUT", "nameOrig").withColumns(own_cell)

    ranges = struct(
        *(
            fold(name).alias(f"{fold.__name__}_{name}")
            for name in ("step", "amount")
            for fold in (F.min, F.max)
        ),
        ceil(count("*") / tile_rows).alias("tiles"),
    )
    sent_ranges = sent.groupBy(cell).agg(ranges.alias("sent"))
    cells = stage(
        sent_ranges.join(cashed.groupBy(cell).agg(ranges.alias("cashed")), cell)
    )

    def tiled(rows: DataFrame, own: str, other: str, earliest: Column) -> DataFrame:
        theirs = col(other)
        in_time = (theirs.max_step >= earliest) & (
            theirs.min_step <= earliest + max_hours
        )
        nearest = least(greatest(amount, theirs.min_amount), theirs.max_amount)
        return (
            salted_left_join(rows, cells, cell, spread_by="txn_id")
            .filter(in_time & amounts_match(amount, nearest))
            .select(
                *cell,
                pmod(xxhash64("txn_id"), col(own).tiles).alias(f"{own}_tile"),
                explode(sequence(lit(0), theirs.tiles - 1)).alias(f"{other}_tile"),
                struct("txn_id", "step", "amount").alias(own),
            )
        )

    transfers = tiled(sent, "sent", "cashed", step)
    cash_outs = tiled(cashed, "cashed", "sent", step - max_hours)
    hours = col("cashed.step") - col("sent.step")
    # A broadcast join would leave the tiles in the tasks that happen to hold them.
    pairs = transfers.join(
        cash_outs.hint("merge"), [*cell, "sent_tile", "cashed_tile"]
    ).filter(
        hours.between(0, max_hours)
        & amounts_match(col("sent.amount"), col("cashed.amount"))
    )
    columns = pairs.select(
        "sent.txn_id", "cashed.txn_id", "account", hours.cast("int"), "sent.amount"
    )
    return columns.toDF("transfer_id", "cash_out_id", "account", "hours", "amount")
