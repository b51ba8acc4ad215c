SELECT safra, cl, COLUMNS('_total$')::DOUBLE FROM ({{cohort_exposure}})
