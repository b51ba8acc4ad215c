WITH calendar AS (
    SELECT segmento,
        unnest(generate_series(DATE '2025-04-01', DATE '2026-05-20', INTERVAL 1 DAY))::DATE
            AS fecha_conversao
    FROM (VALUES ('micro_tc'), ('tc_full')) segments(segmento)
), daily AS (
    SELECT segmento, fecha_conversao AS conversion_day, count(safra) AS cl,
        (lag(cl, 7) OVER w + lag(cl, 14) OVER w + lag(cl, 21) OVER w + lag(cl, 28) OVER w) / 4
            AS baseline
    FROM calendar LEFT JOIN ({{cohort_accounts}}) USING (segmento, fecha_conversao)
    GROUP BY segmento, fecha_conversao
    WINDOW w AS (PARTITION BY segmento ORDER BY fecha_conversao)
)
SELECT *,
    CASE
        WHEN coalesce(baseline, 0) < 5 THEN 'unknown'
        WHEN cl > 2 * baseline THEN 'spike'
        WHEN 2 * cl < baseline THEN 'drop'
        ELSE 'normal'
    END AS alert
FROM daily
