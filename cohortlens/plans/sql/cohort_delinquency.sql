SELECT safra, cl, over6 AS mob1, over15 AS mob2, over30 AS mob3 FROM ({{cohort_measures}})
