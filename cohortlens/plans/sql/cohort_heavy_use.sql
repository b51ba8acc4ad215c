SELECT safra, cl, u0, u3, u7, u14, u30 FROM ({{cohort_measures}})
