-- The first ten mentors by mean score to two places, then by id.
WITH totals AS (
    SELECT mentor_id, full_name, company, count(DISTINCT team_id) AS teams_mentored, count(*) AS combinations,
           sum((score * 100)::HUGEINT) AS hundredths, nullif(count(score), 0) AS scores, max(score) AS best_score
    FROM evaluation
    JOIN project ON project.id = project_id
    JOIN team_mentor USING (team_id)
    JOIN mentor ON mentor.id = mentor_id
    GROUP BY ALL
)
SELECT mentor_id, full_name, company, teams_mentored,
       (sign(hundredths) * ((2 * abs(hundredths) + scores) // (2 * scores)) * 0.01)::DECIMAL(5, 2) AS avg_score
FROM totals
ORDER BY avg_score DESC NULLS LAST, mentor_id
LIMIT 10
