SELECT side, account, step AS last_step, tx_count_1d, tx_count_7d, sum_amount_7d, max_amount_30d
FROM ({{account_hourly_velocity}})
QUALIFY step = max(step) OVER (PARTITION BY side, account)
