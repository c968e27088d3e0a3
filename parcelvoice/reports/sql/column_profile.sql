-- uses: staging_cells
WITH counts AS (SELECT table_name, column_name, value, count(*) AS n FROM staging_cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(*) FILTER (value <> '') AS distinct_count,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count,
       max(strlen(value)) FILTER (value <> '') AS max_bytes,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM counts GROUP BY ALL
