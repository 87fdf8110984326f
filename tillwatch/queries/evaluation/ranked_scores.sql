-- The labelled rows of `scores`, with their place in each `part` and the counts at or above their score.
SELECT *, row_number() OVER (PARTITION BY part ORDER BY score DESC, txn_id) AS position,
    count(*) OVER above AS flagged, sum(isFraud) OVER above::BIGINT AS caught,
    count(*) OVER tied AS tied_rows, sum(isFraud) OVER tied::BIGINT AS tied_frauds,
    count(*) OVER whole AS n, sum(isFraud) OVER whole::BIGINT AS frauds
FROM scores
WHERE score IS NOT NULL AND isFraud IS NOT NULL
WINDOW whole AS (PARTITION BY part), tied AS (PARTITION BY part, score), above AS (PARTITION BY part ORDER BY score DESC)
