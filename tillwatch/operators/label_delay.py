"""Label delay statistics, used to decide how old a payment must be before it can be used for training."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.payments import all_not_null
from tillwatch.functions.periods import (
    DAY,
    MICROS_PER_STEP,
    MONTH,
    STEP_ZERO,
    WEEK,
    step_start_micros,
)
from tillwatch.operators.changes import get_latest_decided_verdicts
from tillwatch.operators.ranking import named_quantiles
from tillwatch.sources.scratch import stage

_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_DEADLINES = {"settled_1d": DAY, "settled_7d": WEEK, "settled_30d": MONTH}


def label_delays(
    payments: DataFrame, verdicts: DataFrame, step_zero: datetime = STEP_ZERO
) -> DataFrame:
    """Summarize final verdicts by channel: their count, how many ``changed`` the label, and the delay in hours.

    Verdicts dated before their payment are counted as ``predated`` and excluded from the delay statistics.
    """
    latest_verdicts = get_latest_decided_verdicts(verdicts).select(
        "txn_id", "channel", "decided_at", col("isFraud").alias("ruled")
    )
    delay = (unix_micros("decided_at") - step_start_micros(step_zero)) / MICROS_PER_STEP
    # Wrap the channel in a struct to make the join key null-safe.
    delays = stage(
        latest_verdicts.join(payments.filter(all_not_null("step")), "txn_id").select(
            struct("channel").alias("group"),
            (~col("ruled").eqNullSafe(col("isFraud"))).alias("changed"),
            when(delay >= 0, delay).alias("hours"),
        )
    )
    totals = delays.groupBy("group").agg(
        count("*").alias("rulings"),
        count_if("changed").alias("changed"),
        count_if(isnull("hours")).alias("predated"),
        F.max("hours").alias("max_hours"),
        *(
            avg((col("hours") <= hours).cast("int")).alias(name)
            for name, hours in _DEADLINES.items()
        ),
    )
    profile = totals.join(
        named_quantiles(delays, "hours", _QUANTILES, by=["group"]), "group", "left"
    )
    return profile.select(
        "group.channel",
        "rulings",
        "changed",
        "predated",
        *_QUANTILES,
        "max_hours",
        *_DEADLINES,
    )
