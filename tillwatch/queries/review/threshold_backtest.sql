WITH days AS (SELECT *, floor(step / 24)::INT AS day FROM scored_payments WHERE step IS NOT NULL AND score IS NOT NULL),
thresholds AS (
    SELECT today.day, quantile_cont(score, 0.99) AS threshold
    FROM (SELECT DISTINCT day FROM days) today JOIN days ON days.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY today.day
)
SELECT day, threshold, count(*) AS n, count(*) FILTER (score >= threshold) AS alerts,
    count(*) FILTER (isFraud = 1) AS frauds, count(*) FILTER (score >= threshold AND isFraud = 1) AS caught
FROM days JOIN thresholds USING (day)
GROUP BY day, threshold
