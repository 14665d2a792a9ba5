-- Projects per current status.
SELECT current_status, count(*) AS total FROM project GROUP BY ALL
