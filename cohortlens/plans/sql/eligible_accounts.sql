FROM accounts
WHERE strftime(fecha_conversao, '%Y-%m') >= '2025-04' AND ccard_global_limit_amt_lc > 0
