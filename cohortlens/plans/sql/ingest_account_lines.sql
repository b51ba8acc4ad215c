WITH judged AS (
    SELECT line_id, [nullif(field, '') FOR field IN string_split(line_text, ';')] AS f,
        CASE
            WHEN lower(f[1]) = 'cus_cust_id' AND strlen(f[1]) = 11 THEN 'header'
            WHEN len(f) != 22 THEN 'bad_field_count'
            WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_customer'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d')
                OR f[2] IS NOT NULL AND (year(try_cast(f[2] AS DATE)) > 0) IS NOT TRUE
                THEN 'bad_date'
            WHEN false IN [regexp_full_match(x, '-?\d{1,16}(\.\d\d?)?') FOR x IN f[4:17]]
                THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM account_lines
), kept AS (
    SELECT line_id, status, if(status = 'ok', f, NULL) AS t,
        if(status = 'ok', [try_cast(x AS DECIMAL(18, 2)) FOR x IN f], NULL) AS n
    FROM judged
)
SELECT line_id, status, t[1]::BIGINT AS cus_cust_id, t[2]::DATE AS fecha_conversao,
    t[3] AS grupo_especial, n[4] AS ccard_global_limit_amt_lc,
    n[5] AS tpv_d0, n[6] AS tpv_d3, n[7] AS tpv_d7, n[8] AS tpv_d14, n[9] AS tpv_d30,
    n[10] AS tpv_pix_d0, n[11] AS tpv_pix_d30,
    n[12] AS deuda_mob1, n[13] AS deuda_mob2, n[14] AS deuda_mob3,
    n[15] AS deuda_over6_mob1, n[16] AS deuda_over15_mob2, n[17] AS deuda_over30_mob3,
    t[18] AS range_bureau, t[19] AS rating_tc, t[20] AS flag_app_ativo, t[21] AS flag_sellers,
    t[22] AS nise_tag
FROM kept
