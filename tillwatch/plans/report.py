"""The model evaluation report: exact metrics and curves as tables, plus an HTML summary page."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import metrics
from tillwatch.operators.review import top_scores
from tillwatch.plans.report_page import render_page
from tillwatch.sources import files
from tillwatch.sources.gold import read_gold
from tillwatch.sources.scratch import stage
from tillwatch.sources.tables import replace_table, with_txn_ids

CURVE_RESOLUTION = 400
TOP_PAYMENTS = 50
TOP_COLUMNS = ("position", "step", "amount", "score")


def write_report(spark: SparkSession, gold_path: str, folder: str) -> DataFrame:
    """Write the evaluation report for a gold layer to ``folder`` and return the single-row metrics table.

    The output consists of the ``metrics``, ``roc_curve``, ``pr_curve`` and ``top_scores`` tables and ``report.html``.
    The stored curves contain every point; the page plots them downsampled to at most 801 points.
    """
    gold = with_txn_ids(read_gold(spark, gold_path))
    points = stage(metrics.operating_points(gold))
    replace_table(metrics.roc_curve(points), f"{folder}/roc_curve")
    replace_table(metrics.pr_curve(points), f"{folder}/pr_curve")

    auc = metrics.compute_auc_from_points(points).select("roc_auc", "pr_auc")
    metrics_df = replace_table(
        metrics.merge_aggregates(auc, metrics.compute_budget_metrics(gold)),
        f"{folder}/metrics",
    )
    ranked = top_scores(gold, TOP_PAYMENTS)
    top = replace_table(
        ranked.select([name for name in TOP_COLUMNS if name in ranked.columns]),
        f"{folder}/top_scores",
    )

    downsampled = metrics.roc_and_pr_curves(
        metrics.downsample_curve(points, CURVE_RESOLUTION)
    )
    curve_points = sorted(downsampled.collect(), key=lambda point: point.flagged)
    page = render_page(
        gold_path, metrics_df.first(), curve_points, sorted(top.collect())
    )
    files.write_bytes(spark, f"{folder}/report.html", page.encode())
    return metrics_df
