-- Rows that fail a declared value check.
WITH failures (table_name, check_name, row_id) AS (
    SELECT 'hackathon', 'team_size', id FROM hackathon WHERE max_team_size < 2 OR max_team_size > 10
    UNION ALL SELECT 'hackathon', 'dates', id FROM hackathon WHERE end_date <= start_date
    UNION ALL SELECT 'mentor', 'max_teams', id FROM mentor WHERE max_teams <= 0
    UNION ALL SELECT 'evaluation', 'score', id FROM evaluation WHERE score < 0 OR score > 100
)
SELECT *, count(*) AS row_count FROM failures GROUP BY ALL
