WITH usable AS (SELECT txn_id, step, isFraud FROM payments WHERE step IS NOT NULL AND isFraud IS NOT NULL),
cut AS (SELECT *, (SELECT quantile_cont(step::DOUBLE, 0.9) FROM usable) AS cutoff FROM usable),
sided AS (SELECT *, if(step <= cutoff, 'train', 'valid') AS split FROM cut)
SELECT *, if(
    split = 'train' AND isFraud = 1,
    (SELECT sum(1 - isFraud) / greatest(sum(isFraud), 1) FROM sided WHERE split = 'train'),
    1
)::DOUBLE AS weight
FROM sided
