WITH cards AS (
    SELECT DISTINCT ON (cus_cust_id, fecha_conversao) *,
        dense_rank() OVER (PARTITION BY cus_cust_id ORDER BY fecha_conversao)::INT AS conversion_no
    FROM ({{cohort_accounts}})
    ORDER BY credit DESC, segmento DESC
)
SELECT a.cus_cust_id, a.fecha_conversao, a.conversion_no, a.segmento, b.segmento AS prev_segmento,
    a.credit AS limit_amt, b.credit AS prev_limit_amt,
    (a.fecha_conversao - b.fecha_conversao)::INT AS gap_days,
    b.segmento = 'micro_tc' AND a.segmento = 'tc_full' AS upgraded
FROM cards a JOIN cards b ON a.cus_cust_id = b.cus_cust_id AND a.conversion_no = b.conversion_no + 1
