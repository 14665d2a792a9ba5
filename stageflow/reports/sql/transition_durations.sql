-- Mean days per lifecycle step over all pairs of rows. A tenth of a day has 8,640,000,000 microseconds.
WITH entries AS (
    SELECT project_id, status, epoch_us(changed_at)::HUGEINT AS micros,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], status) AS stage
    FROM project_status_history
)
SELECT earlier.status AS from_status, later.status AS to_status,
       ((sum(later.micros - earlier.micros) // count(*) + 4320000000) // 8640000000 * 0.1)::DECIMAL(10, 1) AS avg_days
FROM entries earlier
JOIN entries later USING (project_id)
WHERE later.stage = earlier.stage + 1 AND earlier.micros < later.micros
GROUP BY ALL
