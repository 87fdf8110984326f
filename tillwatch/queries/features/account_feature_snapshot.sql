WITH aged AS (
    SELECT *, (SELECT max(step) FROM payments) AS as_of_step, (SELECT max(step) FROM payments) - step::BIGINT AS age
    FROM ({{account_entries}})
)
SELECT account, as_of_step, max(step) AS last_step,
    count(*) FILTER (side = 'orig' AND age <= 24) AS tx_count_orig_1d,
    count(*) FILTER (side = 'orig' AND age <= 168) AS tx_count_orig_7d,
    sum(amount) FILTER (side = 'orig' AND age <= 168) AS sum_amount_orig_7d,
    max(amount) FILTER (side = 'orig' AND age <= 720) AS max_amount_orig_30d,
    count(*) FILTER (side = 'dest' AND age <= 24) AS tx_count_dest_1d,
    count(*) FILTER (side = 'dest' AND age <= 168) AS tx_count_dest_7d,
    sum(amount) FILTER (side = 'dest' AND age <= 168) AS sum_amount_dest_7d,
    max(amount) FILTER (side = 'dest' AND age <= 720) AS max_amount_dest_30d
FROM aged
GROUP BY account, as_of_step
