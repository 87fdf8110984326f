SELECT target_pct, min(score) AS threshold, coalesce(arg_min(flagged, score), 0) AS alerts,
    coalesce(arg_min(caught, score), 0) AS caught, arg_min(caught / flagged, score) AS precision,
    coalesce(arg_min(caught / greatest(frauds, 1), score), 0) AS recall
FROM (VALUES (50), (80), (90), (97)) targets (target_pct)
LEFT JOIN ({{ranked_payments}}) ON 100 * caught >= target_pct * flagged
GROUP BY target_pct
