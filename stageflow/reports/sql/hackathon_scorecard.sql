-- Key figures per competition.
WITH projects AS (
    SELECT project.id, current_status, hackathon_id FROM project JOIN team ON team.id = team_id
), scores AS (
    SELECT DISTINCT evaluation.id, score, hackathon_id
    FROM evaluation JOIN projects ON projects.id = project_id
    WHERE score BETWEEN 0 AND 100
), unplaced AS (
    SELECT id, hackathon_id FROM participant
    EXCEPT SELECT participant_id, hackathon_id FROM team_participant JOIN team ON team.id = team_id
)
SELECT h.id AS hackathon_id,
       (SELECT count(DISTINCT x.id) FROM participant x WHERE x.hackathon_id = h.id) AS participants,
       (SELECT count(*) FROM unplaced x WHERE x.hackathon_id = h.id) AS unplaced,
       (SELECT count(*) FROM team x WHERE x.hackathon_id = h.id) AS teams,
       (SELECT count(DISTINCT mentor_id) FROM team_mentor JOIN team x ON x.id = team_id
        WHERE x.hackathon_id = h.id) AS mentors,
       (SELECT count(*) FROM projects x WHERE x.hackathon_id = h.id) AS projects,
       (SELECT count(*) FROM projects x
        WHERE x.hackathon_id = h.id AND current_status IN ('Delivered', 'Evaluated')) AS delivered,
       (SELECT count(*) FROM scores x WHERE x.hackathon_id = h.id) AS evaluations,
       (SELECT avg(score)::DOUBLE FROM scores x WHERE x.hackathon_id = h.id) AS mean_score
FROM hackathon h
