SELECT safra, cl, d0, d3, d7, d14, d30 FROM ({{cohort_measures}})
