-- One wide row per project.
WITH scores AS (SELECT DISTINCT id, project_id, score FROM evaluation WHERE score BETWEEN 0 AND 100)
SELECT p.id AS project_id, p.team_id, team.hackathon_id, track.name AS track_name, current_status,
       (SELECT count(DISTINCT participant_id) FROM team_participant x WHERE x.team_id = p.team_id) AS members,
       (SELECT count(DISTINCT mentor_id) FROM team_mentor x WHERE x.team_id = p.team_id) AS mentors,
       (SELECT min(changed_at) FROM project_status_history x
        WHERE x.project_id = p.id AND status = 'Approved') AS approved_at,
       (SELECT min(changed_at) FROM project_status_history x
        WHERE x.project_id = p.id AND status = 'Delivered') AS delivered_at,
       (SELECT count(*) FROM scores x WHERE x.project_id = p.id) AS evaluations,
       (SELECT avg(score)::DOUBLE FROM scores x WHERE x.project_id = p.id) AS mean_score,
       (SELECT max(score) FROM scores x WHERE x.project_id = p.id) AS best_score
FROM project p
LEFT JOIN team ON team.id = p.team_id
LEFT JOIN track ON track.id = team.track_id
