SELECT cus_cust_id, fecha_conversao, COLUMNS('^tpv_(d\d+)$') / nullif(credit, 0) * 100 AS "pct_\1"
FROM ({{described_accounts}})
