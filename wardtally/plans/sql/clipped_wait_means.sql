WITH RECURSIVE clipping AS (
    SELECT department, count(*) AS waits, 0 AS rounds, avg(valid_wait) AS raw_mean,
        list(valid_wait) AS remaining
    FROM archived
    WHERE valid_wait IS NOT NULL
    GROUP BY department
    UNION ALL
    SELECT department, waits, rounds + 1, raw_mean, list(wait) FILTER (stays)
    FROM (
        SELECT *,
            abs(wait - avg(wait) OVER own) <= 3 * stddev_pop(wait) OVER own * (1 + 1e-12) AS stays
        FROM (SELECT * EXCLUDE (remaining), unnest(remaining) AS wait FROM clipping)
        WINDOW own AS (PARTITION BY department)
    )
    GROUP BY department, waits, rounds, raw_mean
    HAVING NOT bool_and(stays)
)
SELECT department, waits, len(remaining) AS kept, rounds, raw_mean,
    list_avg(remaining) AS clipped_mean, list_max(remaining) AS max_kept
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY department)
