-- The name of each feature of the matrix `features`, even if it has no rows.
SELECT feature FROM (SELECT count(COLUMNS(* EXCLUDE (txn_id, isFraud))) FROM features)
UNPIVOT (filled FOR feature IN (COLUMNS(*)))
