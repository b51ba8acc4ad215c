WITH scored AS (
    SELECT segmento, horizon_days,
        (spend::DECIMAL(38, 2) * 100)::HUGEINT AS s,
        (credit::DECIMAL(38, 2) * 100)::HUGEINT AS c,
        sign(s) * ((2000000000 * abs(s) + c) // (2 * c)) AS score,
        (s IS NOT NULL AND deuda_over30_mob3 <= 0)::INT AS good,
        (s IS NOT NULL AND deuda_over30_mob3 > 0)::INT AS bad
    FROM ({{horizon_spend}})
    WHERE deuda_over30_mob3 IS NOT NULL
), placed AS (
    SELECT *,
        sum(good) OVER up_to / nullif(sum(good) OVER everyone, 0) AS goods_up_to,
        sum(good) OVER tied / nullif(sum(good) OVER everyone, 0) AS goods_tied,
        sum(bad) OVER up_to / nullif(sum(bad) OVER everyone, 0) AS bads_up_to
    FROM scored
    WINDOW everyone AS (PARTITION BY segmento, horizon_days),
        up_to AS (PARTITION BY segmento, horizon_days ORDER BY score),
        tied AS (PARTITION BY segmento, horizon_days, score)
)
SELECT segmento, horizon_days, sum(good)::BIGINT AS goods, sum(bad)::BIGINT AS bads,
    avg(goods_up_to - goods_tied / 2) FILTER (bad = 1) AS auc,
    max(abs(bads_up_to - goods_up_to)) AS ks
FROM placed
GROUP BY ALL
