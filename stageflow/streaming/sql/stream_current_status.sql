-- Each project's latest log row and the time of its earliest, once the whole log has arrived.
SELECT project_id, id AS history_id, status, changed_at, min(changed_at) OVER (PARTITION BY project_id) AS first_seen_at
FROM project_status_history
WHERE project_id IS NOT NULL AND changed_at IS NOT NULL
  AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY changed_at DESC, id DESC) = 1
