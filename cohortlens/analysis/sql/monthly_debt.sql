-- One row per cohort account and month on book.
SELECT *, unnest([1, 2, 3]) AS mob, unnest([deuda_mob1, deuda_mob2, deuda_mob3]) AS debt,
    unnest([deuda_over6_mob1, deuda_over15_mob2, deuda_over30_mob3]) AS overdue
FROM (SELECT *, row_number() OVER () AS account FROM ({{cohort_accounts}}))
