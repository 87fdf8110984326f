SELECT *, rank() OVER (ORDER BY alerts DESC, max_score DESC) AS risk_rank
FROM (
    SELECT nameDest, count(*) AS n, count(*) FILTER (alert) AS alerts,
        count(DISTINCT nameOrig) FILTER (alert) AS alert_senders,
        coalesce(sum(amount) FILTER (alert), 0) AS alert_amount, max(score) AS max_score
    FROM ({{scored_with_threshold}})
    GROUP BY nameDest
)
WHERE nameDest IS NOT NULL AND alerts > 0
