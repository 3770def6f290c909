WITH RECURSIVE links AS (
    SELECT run.event_log_id, min(other.event_log_id) AS caller
    FROM repair_runs AS run
    LEFT JOIN repair_runs AS other
        ON other.current_query_id = run.parent_query_id AND other.event_log_id <> run.event_log_id
    GROUP BY run.event_log_id
), reached AS (
    SELECT event_log_id, event_log_id AS root_log_id, 0 AS depth FROM links WHERE caller IS NULL
    UNION ALL
    SELECT links.event_log_id, root_log_id, depth + 1 FROM links JOIN reached ON caller = reached.event_log_id
)
SELECT event_log_id, root_log_id, depth FROM links LEFT JOIN reached USING (event_log_id)
