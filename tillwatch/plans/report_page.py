"""Render the report as a self-contained HTML page with inline SVG charts."""

from collections.abc import Sequence
from html import escape

from pyspark.sql import Row

from tillwatch.functions.budgets import REVIEW_RATES

_METRIC_LABELS = {"roc_auc": "ROC-AUC", "pr_auc": "Average precision"} | {
    f"{metric}_{name}": f"{metric.capitalize()} in the top {rate:.1%}"
    for name, rate in REVIEW_RATES.items()
    for metric in ("precision", "recall")
}
_CELL_FORMATS = {"position": "d", "step": "d", "amount": ",.2f", "score": ".6f"}

# The square plot area inside each chart, in SVG units.
_LEFT, _TOP, _SIDE = 56, 12, 340

_STYLE = """
:root { color-scheme: light dark }
:root { --surface: #fcfcfb; --ink: #0b0b0b; --soft: #52514e; --rule: #e1e0d9; --line: #2a78d6 }
@media (prefers-color-scheme: dark) {
  :root { --surface: #1a1a19; --ink: #ffffff; --soft: #c3c2b7; --rule: #2c2c2a; --line: #3987e5 }
}
html { background: var(--surface); color: var(--ink); font: 15px/1.4 sans-serif }
main { max-width: 56rem; margin: 2rem auto; padding: 0 1rem }
dl, .curves { display: flex; flex-wrap: wrap; gap: 1.5rem }
dl div { flex: 0 0 12rem }
dt, p, th { color: var(--soft) }
dd { margin: 0; font-size: 1.8rem; font-weight: 600 }
.curves section { flex: 1 1 20rem }
svg text { fill: var(--soft); font-size: 12px; text-anchor: middle; dominant-baseline: middle }
svg path { stroke: var(--rule) }
svg polyline { fill: none; stroke: var(--line); stroke-width: 2; stroke-linejoin: round }
svg circle { fill: var(--line); stroke: transparent; stroke-width: 16; opacity: 0 }
svg circle:hover { opacity: 1 }
td, th { padding: .2rem 0 .2rem 2.5rem; text-align: end; font-variant-numeric: tabular-nums }
"""


def render_page(
    source: str, metrics: Row, points: Sequence[Row], top_payments: Sequence[Row]
) -> str:
    """Render the page from a metrics row, curve points in descending threshold order and the riskiest payments."""
    tiles = "".join(
        f"<div><dt>{label}</dt><dd>{_format_number(metrics[name], '.4f')}</dd></div>"
        for name, label in _METRIC_LABELS.items()
    )
    roc = _render_chart(
        "ROC curve",
        points,
        ("fpr", "False positive rate"),
        ("recall", "Recall"),
        start=(0, 0),
    )
    pr = _render_chart(
        "Precision-recall curve",
        points,
        ("recall", "Recall"),
        ("precision", "Precision"),
        start=(0, 1),
    )
    return "\n".join(
        [
            '<!DOCTYPE html><html lang="en"><meta charset="utf-8"><title>Fraud model report</title>',
            f"<style>{_STYLE}</style>",
            f"<main><h1>Fraud model report</h1><p>Scores from <code>{escape(source)}</code></p>",
            f"<dl>{tiles}</dl>",
            (
                f'<div class="curves">{roc}{pr}</div>'
                if points
                else "<p>Curves need frauds and other payments.</p>"
            ),
            f"<h2>Riskiest payments</h2>{_render_table(top_payments)}</main></html>",
        ]
    )


def _format_number(value: float | None, fmt: str) -> str:
    return "n/a" if value is None else format(value, fmt)


def _render_table(rows: Sequence[Row]) -> str:
    header = "".join(f"<th>{name}</th>" for name in _CELL_FORMATS)
    body_rows = (
        "".join(
            f"<td>{_format_number(row.asDict().get(name), fmt)}</td>"
            for name, fmt in _CELL_FORMATS.items()
        )
        for row in rows
    )
    return (
        "<table>"
        + "\n".join(f"<tr>{cells}</tr>" for cells in (header, *body_rows))
        + "</table>"
    )


def _place(x: float, y: float) -> tuple[float, float]:
    return round(_LEFT + x * _SIDE, 1), round(_TOP + (1 - y) * _SIDE, 1)


def _render_chart(
    title: str,
    points: Sequence[Row],
    x_axis: tuple[str, str],
    y_axis: tuple[str, str],
    start: tuple[float, float],
) -> str:
    """Render a line chart on the unit square. ``x_axis`` and ``y_axis`` are ``(column, label)`` pairs."""
    (x_column, x_label), (y_column, y_label) = x_axis, y_axis
    bottom, middle = _TOP + _SIDE, _place(0.5, 0.5)
    elements = [
        f'<text x="{middle[0]}" y="{bottom + 36}">{x_label}</text>',
        f'<text transform="translate(10 {middle[1]}) rotate(-90)">{y_label}</text>',
    ]
    for tick in (0, 0.25, 0.5, 0.75, 1):
        x, y = _place(tick, tick)
        elements.append(f'<path d="M{x} {_TOP}v{_SIDE}M{_LEFT} {y}h{_SIDE}"/>')
        elements.append(
            f'<text x="{x}" y="{bottom + 14}">{tick}</text><text x="{_LEFT - 20}" y="{y}">{tick}</text>'
        )

    coords = [_place(point[x_column], point[y_column]) for point in points]
    line = " ".join(f"{x},{y}" for x, y in (_place(*start), *coords))
    elements.append(f'<polyline points="{line}"/>')
    for point, (x, y) in zip(points, coords, strict=True):
        tooltip = f"Threshold {point.threshold:.6g}: {x_label} {point[x_column]:.3f}, {y_label} {point[y_column]:.3f}"
        elements.append(
            f'<circle cx="{x}" cy="{y}" r="4"><title>{tooltip}</title></circle>'
        )
    svg_attrs = f'viewBox="0 0 {_LEFT + _SIDE + 16} {bottom + 48}" role="img" aria-label="{title}"'
    return (
        f"<section><h2>{title}</h2><svg {svg_attrs}>{''.join(elements)}</svg></section>"
    )
