-- The measures of the five breakdown marts per `cell` of the relation `members`.
SELECT unnest(cell), cl, d0, d7, d30, u0, u30, over6, over15, over30 FROM ({{rounded_measures}})
