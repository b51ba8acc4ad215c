SELECT safra, segmento, horizon_days, count(*) AS cl, count(spend) AS observed,
    100 * avg(spend / credit) AS mean_pct,
    100 * median(spend / credit) AS median_pct,
    100 * sum(spend) / sum(credit) FILTER (spend IS NOT NULL) AS weighted_pct,
    100 * avg((spend > 0)::INT) AS active_pct,
    100 * avg((spend > credit)::INT) AS over_limit_pct
FROM ({{horizon_spend}})
GROUP BY ALL
