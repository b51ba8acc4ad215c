-- One row per cohort account and horizon.
SELECT *, unnest([0, 3, 7, 14, 30]) AS horizon_days,
    unnest([tpv_d0, tpv_d3, tpv_d7, tpv_d14, tpv_d30]) AS spend
FROM ({{cohort_accounts}})
