SELECT safra, cl, safra = '2026-05' AS parcial FROM ({{cohort_exposure}})
