SELECT safra, cl, pix0, pix30 FROM ({{cohort_measures}})
