-- The outcome of each requested competition deletion and the tracks that go with it.
WITH targets AS (
    SELECT DISTINCT hackathon_id,
           CASE WHEN hackathon_id NOT IN (SELECT id FROM hackathon) THEN 'not_found'
                WHEN hackathon_id IN (SELECT hackathon_id FROM participant UNION SELECT hackathon_id FROM team)
                    THEN 'blocked'
                WHEN hackathon_id IN (SELECT track.hackathon_id FROM track JOIN team ON track_id = track.id)
                    THEN 'blocked_by_track'
                ELSE 'deleted' END AS outcome
    FROM write_request
    WHERE kind = 'delete_hackathon' AND hackathon_id IS NOT NULL
)
SELECT *, (SELECT count(*) FROM track x WHERE x.hackathon_id = t.hackathon_id AND outcome = 'deleted') AS tracks_removed
FROM targets t
