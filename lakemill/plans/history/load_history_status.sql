WITH latest AS (
    SELECT *, count(*) OVER same_file AS tries
    FROM (SELECT DISTINCT * FROM copy_history)
    WINDOW same_file AS (PARTITION BY table_catalog_name, table_schema_name, table_name, file_name)
    QUALIFY row_number() OVER (same_file ORDER BY last_load_time DESC, status DESC NULLS LAST) = 1
)
SELECT table_catalog_name, table_schema_name, table_name, status,
       count(*) AS files, sum(tries)::BIGINT AS attempts, max(last_load_time) AS newest_load_time
FROM latest
GROUP BY ALL
