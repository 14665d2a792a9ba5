-- Each project's time from first approval to the first delivery after it, once the whole log has arrived.
WITH approvals AS (
    SELECT project_id, min(changed_at) AS approved_at FROM project_status_history WHERE status = 'Approved' GROUP BY ALL
)
SELECT project_id, approved_at, min(changed_at) AS delivered_at,
       (epoch_us(min(changed_at)) - epoch_us(approved_at)) / 86400e6 AS elapsed_days
FROM approvals JOIN project_status_history USING (project_id)
WHERE status = 'Delivered' AND changed_at > approved_at
GROUP BY project_id, approved_at
