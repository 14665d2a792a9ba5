-- Per competition, its people by email: new, seen earlier, and seen again later.
WITH visits AS (
    SELECT DISTINCT hackathon_id, start_date,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person
    FROM participant JOIN hackathon ON hackathon.id = hackathon_id
    WHERE start_date IS NOT NULL AND person != ''
), flagged AS (
    SELECT hackathon_id,
           EXISTS (FROM visits x WHERE x.person = v.person AND x.start_date < v.start_date) AS earlier,
           EXISTS (FROM visits x WHERE x.person = v.person AND x.start_date > v.start_date) AS later
    FROM visits v
)
SELECT hackathon_id, count(*) AS people, count(*) FILTER (NOT earlier) AS newcomers,
       count(*) FILTER (earlier) AS returners, count(*) FILTER (later) AS came_back
FROM flagged
GROUP BY ALL
