WITH cells AS (
    SELECT 'accounts' AS table_name, *
    FROM (SELECT {shown: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM accounts)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'channel_log', *
    FROM (SELECT {shown: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM channel_log)
    UNPIVOT (cell FOR column_name IN (*))
), counted AS (
    SELECT *, count(cell.shown) OVER (PARTITION BY table_name, column_name, cell.shown) AS alike
    FROM cells
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell.shown) AS null_count,
    count(DISTINCT cell.shown) AS distinct_count, max(alike) AS top_count,
    max(length(cell.shown)::INT) FILTER (cell.kind = 'VARCHAR') AS max_length
FROM counted
GROUP BY ALL
