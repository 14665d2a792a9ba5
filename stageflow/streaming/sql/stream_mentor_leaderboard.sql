-- Every mentor's score totals and rank, once all evaluations have arrived.
SELECT mentor_id, count(DISTINCT team_id) AS scored_teams, count(*) AS evaluations,
       avg(score)::DOUBLE AS mean_score, max(score) AS best_score,
       rank() OVER (ORDER BY sum((score * 100)::HUGEINT) * 1e20::HUGEINT // count(*) DESC) AS ranking
FROM (SELECT DISTINCT * FROM evaluation WHERE score BETWEEN 0 AND 100)
JOIN project ON project.id = project_id
JOIN (SELECT DISTINCT team_id, mentor_id FROM team_mentor) USING (team_id)
JOIN mentor ON mentor.id = mentor_id
GROUP BY mentor_id
