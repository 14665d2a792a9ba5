-- Registrations merged by competition and email, with the next ids for new people.
WITH wanted AS (
    SELECT hackathon_id, email, arg_max(full_name, seq) AS full_name, count(*) AS requests, min(seq) AS first_seq
    FROM write_request
    WHERE kind = 'register' AND hackathon_id IN (SELECT id FROM hackathon)
      AND length(full_name) <= 200 AND length(email) <= 200
    GROUP BY hackathon_id, email
), known AS (
    SELECT hackathon_id, email, id, full_name AS stored_name
    FROM participant
    QUALIFY row_number() OVER (PARTITION BY hackathon_id, email ORDER BY id) = 1
)
SELECT hackathon_id, email,
       coalesce(id, (SELECT coalesce(max(id), 0) FROM participant)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_seq)) AS participant_id,
       full_name, requests,
       CASE WHEN id IS NULL THEN 'inserted' WHEN stored_name = full_name THEN 'unchanged' ELSE 'updated' END AS outcome
FROM wanted LEFT JOIN known USING (hackathon_id, email)
