-- Distinct participants and teams per track name, with each name's percentage.
WITH names AS (
    SELECT track.name AS track_name,
           count(DISTINCT participant_id) AS total_participants, count(DISTINCT team_id) AS total_teams
    FROM team_participant
    JOIN team ON team.id = team_id
    JOIN track ON track.id = track_id
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(total_participants) OVER (), 0) AS everyone FROM names
)
SELECT track_name, total_participants, total_teams,
       ((20000 * total_participants + everyone) // (2 * everyone) * 0.01)::DECIMAL(5, 2) AS pct_total
FROM shares
