-- The log rows that bring each project's history in line with its status.
WITH latest AS (
    SELECT project_id, status, changed_at
    FROM project_status_history
    WHERE changed_at IS NOT NULL AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC, id DESC) = 1
)
SELECT id AS project_id, latest.status AS logged_status, current_status AS status,
       greatest(changed_at, TIMESTAMP '2025-01-01') AS changed_at,
       (SELECT coalesce(max(id), 0) FROM project_status_history) + row_number() OVER (ORDER BY id) AS history_id
FROM project LEFT JOIN latest ON latest.project_id = id
WHERE current_status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
  AND latest.status IS DISTINCT FROM current_status
