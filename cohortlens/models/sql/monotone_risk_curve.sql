-- The fit at a point is the greatest, over starts, of the least rate of a stretch that covers it.
WITH points AS (
    SELECT segmento,
        least(greatest((tpv_d7::DECIMAL(38, 2) * 10000)::HUGEINT
            // (credit::DECIMAL(38, 2) * 100)::HUGEINT, 0), 100)::INT AS use_pct,
        count(*) AS cl, count(*) FILTER (deuda_over30_mob3 > 0) AS bads
    FROM ({{cohort_accounts}})
    WHERE tpv_d7 IS NOT NULL AND deuda_over30_mob3 IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT segmento, a.use_pct AS low, b.use_pct AS high,
        sum(b.bads) OVER w / sum(b.cl) OVER w AS rate
    FROM points a JOIN points b USING (segmento)
    WHERE a.use_pct <= b.use_pct
    WINDOW w AS (PARTITION BY segmento, a.use_pct ORDER BY b.use_pct)
), per_start AS (
    SELECT points.*, low, min(rate) AS rate
    FROM points JOIN stretches USING (segmento)
    WHERE use_pct BETWEEN low AND high
    GROUP BY ALL
)
SELECT segmento, use_pct, cl, bads, max(rate) AS fitted_rate FROM per_start GROUP BY ALL
