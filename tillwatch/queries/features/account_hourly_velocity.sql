SELECT DISTINCT ON (side, account, step) side, account, step,
    count(*) OVER (own RANGE 0 PRECEDING) AS tx_count_hour,
    count(*) OVER (own RANGE 24 PRECEDING) AS tx_count_1d,
    count(*) OVER (own RANGE 168 PRECEDING) AS tx_count_7d,
    sum(amount) OVER (own RANGE 168 PRECEDING) AS sum_amount_7d,
    max(amount) OVER (own RANGE 720 PRECEDING) AS max_amount_30d
FROM ({{account_entries}})
WINDOW own AS (PARTITION BY side, account ORDER BY step::BIGINT)
