WITH RECURSIVE links AS (SELECT * FROM payments WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL),
neighbours AS (SELECT nameOrig AS account, nameDest AS other FROM links UNION SELECT nameDest, nameOrig FROM links),
connected AS (
    SELECT account, account AS origin FROM neighbours
    UNION
    SELECT other, origin FROM connected JOIN neighbours USING (account) WHERE origin < other
),
members AS (SELECT account, min(origin) AS ring FROM connected GROUP BY account),
totals AS (
    SELECT ring, count(*) AS ring_frauds, coalesce(sum(amount), 0) AS ring_amount
    FROM links JOIN members ON account = nameDest
    GROUP BY ring
)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts, ring_frauds, ring_amount
FROM members JOIN totals USING (ring)
