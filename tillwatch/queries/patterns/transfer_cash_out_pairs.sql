SELECT sent.txn_id AS transfer_id, cashed.txn_id AS cash_out_id, sent.nameDest AS account,
    (cashed.step::BIGINT - sent.step)::INT AS hours, sent.amount
FROM payments sent JOIN payments cashed ON sent.nameDest = cashed.nameOrig
WHERE sent.type = 'TRANSFER' AND cashed.type = 'CASH_OUT'
    AND cashed.step::BIGINT - sent.step BETWEEN 0 AND 24 AND abs(sent.amount - cashed.amount) <= 1
