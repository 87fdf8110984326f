-- The velocity of each row of `ledger` that is `wanted`, over the rows whose `turn` is not later.
WITH sides AS (
    SELECT txn_id, turn, wanted, step::BIGINT AS step, amount,
        unnest(['orig', 'dest']) AS side, unnest([nameOrig, nameDest]) AS account
    FROM ledger
), seen AS (
    SELECT own.txn_id, own.side, other.amount, coalesce(own.step - other.step, 0) AS age
    FROM sides own
    JOIN sides other ON own.side = other.side AND own.account IS NOT DISTINCT FROM other.account
        AND (own.step IS NULL) = (other.step IS NULL) AND other.turn <= own.turn
    WHERE own.wanted
)
SELECT txn_id,
    count(*) FILTER (side = 'orig' AND age <= 24) AS tx_count_orig_1d,
    count(*) FILTER (side = 'orig' AND age <= 168) AS tx_count_orig_7d,
    sum(amount) FILTER (side = 'orig' AND age <= 168) AS sum_amount_orig_7d,
    max(amount) FILTER (side = 'orig' AND age <= 720) AS max_amount_orig_30d,
    count(*) FILTER (side = 'dest' AND age <= 24) AS tx_count_dest_1d,
    count(*) FILTER (side = 'dest' AND age <= 168) AS tx_count_dest_7d,
    sum(amount) FILTER (side = 'dest' AND age <= 168) AS sum_amount_dest_7d,
    max(amount) FILTER (side = 'dest' AND age <= 720) AS max_amount_dest_30d
FROM seen
WHERE age >= 0
GROUP BY txn_id
