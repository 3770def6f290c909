WITH folders AS (
    SELECT CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) ELSE '' END AS folder,
           count(*) AS files,
           count(*) FILTER (regexp_full_match(file_name, '.*[.](csv|json)')) AS matching_files,
           sum(strlen(content))::BIGINT AS total_bytes,
           max(last_modified) AS newest
    FROM (FROM aqi_files UNION ALL FROM match_files UNION ALL FROM feed_files)
    GROUP BY folder
), scaled AS (
    SELECT *, least((length(bin(total_bytes)) - 1) // 10, 5) AS steps, 1::HUGEINT << (10 * steps) AS unit FROM folders
)
SELECT folder, files, matching_files, total_bytes,
       (((total_bytes * 200::HUGEINT + unit) // (2 * unit))::BIGINT * 0.01)::VARCHAR
           || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1] AS size_text,
       newest
FROM scaled
