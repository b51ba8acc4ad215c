-- Every rounded measure per `cell` of the relation `members`, in whole-number arithmetic.
WITH uses AS (
    SELECT *,
        unnest(['0', '3', '7', '14', '30']) AS horizon,
        unnest([tpv_d0, tpv_d3, tpv_d7, tpv_d14, tpv_d30]) AS spend
    FROM members
), ratios AS (
    SELECT cell, horizon,
        spend::DOUBLE / credit::DOUBLE AS ratio,
        (spend::DECIMAL(38, 2) * 100)::HUGEINT AS s,
        (credit::DECIMAL(38, 2) * 100)::HUGEINT AS c,
        sign(s) * ((2000000000 * abs(s) + c) // (2 * c)) AS billionths
    FROM uses
), sides AS (
    SELECT cell,
        unnest(['d', 'ratio_u', 'percent_u', 'u']) || horizon AS measure,
        unnest([billionths, if(ratio >= 0.8::DOUBLE, 1, 0), if(ratio * 100 >= 80, 1, 0),
                if(billionths >= 800000000, 1, 0)]) AS part,
        unnest([if(s IS NULL, 0, 1000000000), 1, 1, 1])::HUGEINT AS whole
    FROM ratios
    UNION ALL
    SELECT cell,
        unnest(['pix0', 'pix30', 'over6', 'over15', 'over30']),
        (unnest([tpv_pix_d0, tpv_pix_d30, deuda_over6_mob1, deuda_over15_mob2, deuda_over30_mob3])
            ::DECIMAL(38, 2) * 100)::HUGEINT,
        (unnest([tpv_d0, tpv_d30, deuda_mob1, deuda_mob2, deuda_mob3])
            ::DECIMAL(38, 2) * 100)::HUGEINT
    FROM members
), rounded AS (
    SELECT cell, measure, count(*) AS cl, sum(part) AS n, nullif(sum(whole), 0) AS d,
        if(measure LIKE 'over%', 100, 10) AS steps,
        sign(n) * sign(d) * ((200 * steps * abs(n) + abs(d)) // (2 * abs(d))) / steps AS pct
    FROM sides
    GROUP BY cell, measure
)
FROM (SELECT cell, cl, measure, pct FROM rounded)
PIVOT (max(pct) FOR measure IN (
    'd0', 'd3', 'd7', 'd14', 'd30', 'u0', 'u3', 'u7', 'u14', 'u30',
    'ratio_u0', 'ratio_u7', 'ratio_u30', 'percent_u0', 'percent_u7', 'percent_u30',
    'pix0', 'pix30', 'over6', 'over15', 'over30'
))
