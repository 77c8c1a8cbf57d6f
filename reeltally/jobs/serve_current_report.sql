WITH fed AS MATERIALIZED (${merge_rental_feed}),
     after_feed AS MATERIALIZED (WITH rental AS (FROM fed) SELECT * FROM (${daily_report}))
SELECT 'published' AS stage, * FROM (${daily_report})
UNION ALL SELECT 'feed', * FROM after_feed
UNION ALL SELECT 'backfilled', * FROM after_feed
UNION ALL SELECT 'uploads', * FROM (${refresh_daily_report})
