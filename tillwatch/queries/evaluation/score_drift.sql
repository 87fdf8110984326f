WITH weekly AS (SELECT floor(step / 168)::INT AS week, score FROM scored_payments WHERE step IS NOT NULL AND score IS NOT NULL),
sorted AS (SELECT week, list(score ORDER BY score) AS scores, count(*) AS n FROM weekly GROUP BY week),
pairs AS (
    SELECT this.week, this.n, this.scores, past.n AS previous_n, past.scores AS previous, unnest(range(10)) AS bin
    FROM sorted this JOIN sorted past ON past.week = this.week - 1
), bins AS (
    SELECT *, if(bin = 0, '-inf'::DOUBLE, previous[(bin * previous_n + 9) // 10]) AS low,
        if(bin = 9, 'inf'::DOUBLE, previous[((bin + 1) * previous_n + 9) // 10]) AS high
    FROM pairs
), shares AS (
    SELECT week, n, previous_n,
        (len(list_filter(scores, lambda s: s > low AND s <= high)) + 0.5) / (n + 5) AS p,
        (len(list_filter(previous, lambda s: s > low AND s <= high)) + 0.5) / (previous_n + 5) AS q
    FROM bins
)
SELECT week, n, previous_n, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
