WITH merged AS MATERIALIZED (${merge_rental_feed})
SELECT * FROM (
    WITH rental AS (FROM merged)
    SELECT * FROM (${daily_duration_stats})
)
