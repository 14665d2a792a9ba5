-- Days from Approved to Delivered over all pairs of rows. A hundredth of a day has 864,000,000 microseconds.
WITH gaps AS (
    SELECT (epoch_us(later.changed_at) - epoch_us(earlier.changed_at))::HUGEINT AS gap
    FROM project_status_history earlier
    JOIN project_status_history later USING (project_id)
    WHERE earlier.status = 'Approved' AND later.status = 'Delivered' AND earlier.changed_at < later.changed_at
)
SELECT count(*) AS projects_analyzed,
       ((sum(gap) // count(*) + 432000000) // 864000000 * 0.01)::DECIMAL(10, 2) AS avg_days,
       ((min(gap) + 432000000) // 864000000 * 0.01)::DECIMAL(10, 2) AS min_days,
       ((max(gap) + 432000000) // 864000000 * 0.01)::DECIMAL(10, 2) AS max_days
FROM gaps
