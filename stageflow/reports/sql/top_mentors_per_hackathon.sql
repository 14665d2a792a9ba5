-- The mentors who rank at most third in a competition by exact mean score.
SELECT hackathon_id, mentor_id, count(DISTINCT team_id) AS scored_teams, count(*) AS evaluations,
       avg(score)::DOUBLE AS mean_score,
       rank() OVER (PARTITION BY hackathon_id
                    ORDER BY sum((score * 100)::HUGEINT) * 1e20::HUGEINT // count(*) DESC) AS ranking
FROM (SELECT DISTINCT * FROM evaluation WHERE score BETWEEN 0 AND 100)
JOIN project ON project.id = project_id
JOIN (SELECT DISTINCT team_id, mentor_id FROM team_mentor) USING (team_id)
JOIN team ON team.id = team_id
JOIN mentor ON mentor.id = mentor_id
WHERE hackathon_id IS NOT NULL
GROUP BY hackathon_id, mentor_id
QUALIFY ranking <= 3
