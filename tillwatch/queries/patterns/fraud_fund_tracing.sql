WITH RECURSIVE transfers AS (
    SELECT * FROM payments WHERE type = 'TRANSFER' AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL
), trails AS (
    SELECT nameDest AS account, step AS arrived, true AS direct FROM transfers WHERE isFraud = 1
    UNION
    SELECT nameDest, step, false FROM trails JOIN transfers ON nameOrig = account AND step >= arrived
)
SELECT account, min(arrived) AS reached_step, bool_or(direct) AS direct FROM trails GROUP BY account
