SELECT file_name
FROM aqi_files
WHERE (file_name, 'AQI_DB', 'STAGING', 'RAW_AQI_DATA') NOT IN (
    SELECT (file_name, table_catalog_name, table_schema_name, table_name) FROM copy_history WHERE status = 'Loaded'
)
