-- uses: staging_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (coalesce(value, '') = '') AS empty_count,
       coalesce(sum(strlen(value)), 0)::BIGINT AS byte_count
FROM staging_cells GROUP BY 1, 2
