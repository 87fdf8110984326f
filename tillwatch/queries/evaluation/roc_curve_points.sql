SELECT flagged, score AS threshold, (flagged - caught) / nullif(n - frauds, 0) AS fpr, caught / nullif(frauds, 0) AS tpr,
    lag(score) OVER falling IS NULL
        OR lead([tied_rows, tied_frauds]) OVER falling IS DISTINCT FROM [tied_rows, tied_frauds] AS plotted
FROM (SELECT DISTINCT ON (score) * FROM ({{ranked_payments}}))
WINDOW falling AS (ORDER BY score DESC)
UNION ALL
SELECT 0, NULL, 0, 0, true
