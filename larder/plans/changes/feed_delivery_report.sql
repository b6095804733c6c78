WITH edits AS (
    SELECT edit_id, code, edited_at, received_at, count(*) AS n_deliveries
    FROM product_edits
    GROUP BY ALL
),
arrivals AS (
    SELECT
        *,
        EXISTS (
            FROM edits AS other
            WHERE other.code = edits.code
                AND other.received_at < edits.received_at
                AND other.edited_at > edits.edited_at
        ) AS overtaken
    FROM edits
)
SELECT
    CAST(received_at AS DATE) AS day,
    count(*) AS n_edits,
    CAST(sum(n_deliveries - 1) AS BIGINT) AS n_repeats,
    count(*) FILTER (code IS NULL) AS n_codeless,
    count(*) FILTER (received_at < edited_at) AS n_early,
    count(*) FILTER (received_at > edited_at + INTERVAL 48 HOUR) AS n_late,
    count(*) FILTER (overtaken) AS n_overtaken,
    CAST(max(date_diff('day', edited_at, received_at)) AS INTEGER) AS max_days_behind
FROM arrivals
GROUP BY day
