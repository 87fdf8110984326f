SELECT per_mille::INT AS per_mille, count(*) AS k, min(score) AS min_score, sum(isFraud)::BIGINT AS caught,
    avg(isFraud) AS precision, sum(isFraud) / greatest(max(frauds), 1) AS recall,
    coalesce(sum(amount) FILTER (isFraud = 1), 0) AS caught_amount
FROM (SELECT *, unnest(range(1, 51)) AS per_mille FROM ({{ranked_payments}}))
WHERE position <= (n * per_mille + 999) // 1000
GROUP BY per_mille
