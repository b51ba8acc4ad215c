SELECT safra, cl, safra IN ('2026-04', '2026-05') AS parcial FROM ({{cohort_exposure}})
