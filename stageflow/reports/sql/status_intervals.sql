-- One row per unbroken stay of a project in a status.
WITH entries AS (
    SELECT DISTINCT id, project_id, status, changed_at,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], status) AS stage
    FROM project_status_history
    WHERE project_id IS NOT NULL AND changed_at IS NOT NULL AND stage IS NOT NULL
), flagged AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY project_id ORDER BY changed_at, id) AS begins
    FROM entries
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY project_id ORDER BY changed_at, id))::BIGINT AS stay_no
    FROM flagged
)
SELECT project_id, stay_no, status, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY project_id ORDER BY stay_no) AS valid_to, count(*) AS log_rows
FROM numbered
GROUP BY project_id, stay_no, status
