-- The described accounts that belong to some cohort.
FROM ({{described_accounts}}) WHERE fecha_conversao >= DATE '2025-04-01' AND credit > 0
