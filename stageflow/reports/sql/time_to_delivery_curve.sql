-- The Kaplan-Meier share of approved projects still undelivered after each number of days.
WITH entries AS (
    SELECT * FROM project_status_history WHERE project_id IS NOT NULL AND changed_at IS NOT NULL
), starts AS (
    SELECT project_id, min(changed_at) AS started FROM entries WHERE status = 'Approved' GROUP BY ALL
), spans AS (
    SELECT started,
           (SELECT min(changed_at) FROM entries x
            WHERE x.project_id = starts.project_id AND status = 'Delivered' AND changed_at > started) AS ended,
           (SELECT max(changed_at) FROM entries) AS horizon
    FROM starts
), endings AS (
    SELECT (epoch_us(coalesce(ended, horizon)) - epoch_us(started)) // 86400000000 AS elapsed_days,
           count(ended) AS delivered, count(*) - count(ended) AS censored
    FROM spans
    GROUP BY 1
), risks AS (
    SELECT elapsed_days, (sum(delivered + censored) OVER (ORDER BY elapsed_days DESC))::BIGINT AS at_risk,
           delivered, censored
    FROM endings
)
SELECT *, product(1 - delivered / at_risk) OVER (ORDER BY elapsed_days) AS undelivered_share FROM risks
