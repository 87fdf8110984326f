"""Streaming jobs over scored payments: hourly summaries, daily top scores, alert cases and verdicts."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, isnull, lit, pmod, unix_micros

from tillwatch.functions.payments import all_not_null, is_alert
from tillwatch.functions.periods import (
    DAY,
    MICROS_PER_SECOND,
    MICROS_PER_STEP,
    STEP_ZERO,
    WEEK,
    day,
    step_start_micros,
)
from tillwatch.operators.alerts import summary_aggregates
from tillwatch.operators.review import top_scores
from tillwatch.sources.versioned import DELETED, AppendTable, KeyedTable
from tillwatch.streaming.job import AggregateJob, StreamJob
from tillwatch.streaming.state import pre_aggregate, apply_with_state


class HourlySummary(AggregateJob):
    """Maintain the published summary for each step, counting alerts at the given score threshold."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float) -> None:
        ddl = "step int, n bigint, avg_score double, fraud_count bigint, alerts bigint"
        super().__init__(spark, folder, ddl, keys=("step",))
        self.threshold = threshold

    def prepare(self, scored: DataFrame) -> DataFrame:
        return scored.groupBy("step").agg(*summary_aggregates(self.threshold))


class DailyTopScores(StreamJob):
    """Maintain the highest-scoring payments per day. Late payments are ranked within the day they occurred."""

    def __init__(self, spark: SparkSession, folder: str, count: int = 50) -> None:
        super().__init__(spark, folder)
        self.count = count
        ddl = "day int, position bigint, txn_id bigint, step int, amount double, score double"
        self.lists = KeyedTable(spark, f"{folder}/lists", ddl, keys=("day", "position"))

    def prepare(self, scored: DataFrame) -> DataFrame:
        return scored.filter(all_not_null("step", "score")).select(
            day().alias("day"), "txn_id", "step", "amount", "score"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_top_scores = self.lists.read(
            before=version, for_keys=batch.select("day")
        ).drop("position")
        self.lists.upsert(
            top_scores(batch.unionByName(previous_top_scores), self.count, by=["day"]),
            version,
        )

    def read(self) -> DataFrame:
        return self.lists.read()


class AlertCases(AggregateJob):
    """Sessionize each sender's alerts into cases, splitting on gaps over ``max_gap`` steps. Cases are kept in state."""

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float, max_gap: int = DAY
    ) -> None:
        super().__init__(
            spark,
            folder,
            f"nameOrig string, {_CASE_DDL}",
            keys=("nameOrig", "first_step"),
        )
        self.threshold, self.max_gap = threshold, max_gap

    def prepare(self, scored: DataFrame) -> DataFrame:
        alerts = scored.filter(
            all_not_null("nameOrig", "step") & is_alert(self.threshold)
        )
        alerts_with_count = alerts.withColumn("alerts", lit(1).cast("long")).fillna(
            0.0, "amount"
        )
        hourly_df = pre_aggregate(
            alerts_with_count,
            ["nameOrig", "step"],
            alerts="sum",
            amount="sum",
            score="max",
        )
        update_state = partial(_add_alerts, self.max_gap)
        changes_ddl = f"{self.groups.ddl}, {DELETED} boolean"
        return apply_with_state(
            hourly_df,
            ["nameOrig"],
            update_state,
            f"cases array<struct<{_CASE_DDL}>>",
            changes_ddl,
        )


_CASE_DDL = (
    "first_step int, last_step int, alerts bigint, amount_sum double, max_score double"
)


class _Case(NamedTuple):
    first_step: int
    last_step: int
    alerts: int
    amount_sum: float
    max_score: float

    def absorb(self, later: "_Case") -> "_Case":
        last_step = max(self.last_step, later.last_step)
        max_score = max(self.max_score, later.max_score)
        alerts = self.alerts + later.alerts
        amount_sum = self.amount_sum + later.amount_sum
        return _Case(self.first_step, last_step, alerts, amount_sum, max_score)


def _add_alerts(
    max_gap: int, state: tuple | None, hours: Iterator[tuple]
) -> tuple[tuple, list[tuple]]:
    """Merge hourly totals into a sender's cases. Return the new state, changed cases and tombstones for merged ones."""
    previous_cases = {case[0]: _Case(*case) for case in state[0]} if state else {}
    intervals = dict(previous_cases)
    for step, *totals in hours:
        hourly_case = _Case(step, step, *totals)
        intervals[step] = (
            intervals[step].absorb(hourly_case) if step in intervals else hourly_case
        )
    cases: list[_Case] = []
    for interval in sorted(intervals.values()):
        within_gap = cases and interval.first_step - cases[-1].last_step <= max_gap
        cases.append(cases.pop().absorb(interval) if within_gap else interval)
    upserts = [
        (*case, False)
        for case in cases
        if previous_cases.pop(case.first_step, None) != case
    ]
    return (list(map(tuple, cases)),), upserts + [
        (*case, True) for case in previous_cases.values()
    ]


class AlertVerdicts(StreamJob):
    """Join alerts to verdicts decided within the following ``max_wait`` steps, regardless of arrival order.

    Both sides are buffered in stream-stream join state. Each payment's verdicts are salted across ``salts`` join keys.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float,
        max_wait: int = WEEK,
        step_zero: datetime = STEP_ZERO,
        salts: int = 8,
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.max_wait = max_wait
        self.step_zero = step_zero
        self.salts = salts
        ddl = "txn_id bigint, verdict_id bigint, step int, score double, verdict_label int, wait_seconds bigint"
        self.events = AppendTable(spark, f"{folder}/events", ddl)

    def prepare(self, scored: DataFrame, verdicts: DataFrame) -> DataFrame:
        alerts = scored.filter(all_not_null("step") & is_alert(self.threshold)).select(
            "txn_id", "step", "score"
        )
        deduplicated_verdicts = verdicts.filter(all_not_null("txn_id")).dropDuplicates(
            ["verdict_id"]
        )
        salted = deduplicated_verdicts.withColumn(
            "salt", pmod(F.hash("verdict_id"), self.salts)
        )
        wait_micros = unix_micros("decided_at") - step_start_micros(self.step_zero)
        matches = (
            salted.join(
                alerts.withColumn("salt", explode(lit(list(range(self.salts))))),
                ["txn_id", "salt"],
            )
            .filter(wait_micros.between(0, self.max_wait * MICROS_PER_STEP))
            .withColumns(
                {
                    "verdict_label": col("isFraud"),
                    "wait_seconds": floor(wait_micros / MICROS_PER_SECOND),
                }
            )
            .select(*alerts.columns, "verdict_id", "verdict_label", "wait_seconds")
        )
        return matches.unionByName(alerts, allowMissingColumns=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.events.append(batch, version)

    def read(self) -> DataFrame:
        """Return alert-verdict matches, plus one row with null verdict columns for each alert not yet matched."""
        events = self.events.read()
        matches = events.filter(all_not_null("verdict_id"))
        unmatched = events.filter(isnull("verdict_id")).join(
            matches.select("txn_id").distinct(), "txn_id", "anti"
        )
        return matches.unionByName(unmatched)
