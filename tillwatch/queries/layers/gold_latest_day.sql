SELECT * FROM scored_payments WHERE floor(step / 24) = (SELECT floor(max(step) / 24) FROM scored_payments)
