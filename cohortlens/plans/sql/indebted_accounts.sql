-- The cohort accounts that owed something at month three and whose outcome is known.
FROM ({{cohort_accounts}}) WHERE deuda_mob3 > 0 AND deuda_over30_mob3 IS NOT NULL
