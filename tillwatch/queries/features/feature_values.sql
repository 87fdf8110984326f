-- The matrix `features` with one row per payment and feature.
SELECT * FROM (SELECT txn_id, isFraud, COLUMNS(* EXCLUDE (txn_id, isFraud))::DOUBLE FROM features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (txn_id, isFraud))))
