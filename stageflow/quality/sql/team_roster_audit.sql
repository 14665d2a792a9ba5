-- The make-up of every team.
WITH seats AS (
    SELECT *, EXISTS (FROM team_participant x
                      WHERE x.participant_id = own.participant_id AND x.team_id != own.team_id) AS elsewhere
    FROM team_participant own
)
SELECT team.id AS team_id,
       count(DISTINCT participant_id) AS members,
       count(DISTINCT participant_id) FILTER (role = 'Lead') AS leads,
       count(DISTINCT participant_id) FILTER (participant.hackathon_id != team.hackathon_id) AS outsiders,
       count(DISTINCT participant_id) FILTER (elsewhere) AS shared,
       coalesce(bool_or(track.hackathon_id != team.hackathon_id), false) AS foreign_track
FROM team
LEFT JOIN track ON track.id = track_id
LEFT JOIN seats ON seats.team_id = team.id
LEFT JOIN participant ON participant.id = participant_id
GROUP BY team.id
