-- Teams and mentors with more distinct partners than their limit.
WITH owners (kind, owner_id, used, allowed) AS (
    SELECT 'team', team.id, count(DISTINCT participant_id), max_team_size
    FROM team_participant JOIN team ON team.id = team_id JOIN hackathon ON hackathon.id = hackathon_id
    GROUP BY ALL
    UNION ALL
    SELECT 'mentor', mentor.id, count(DISTINCT team_id), max_teams
    FROM team_mentor JOIN mentor ON mentor.id = mentor_id
    GROUP BY ALL
)
SELECT *, used - allowed AS excess FROM owners WHERE used >= 1 AND used > allowed
