WITH old AS (
    UNPIVOT (SELECT rental_day, COLUMNS(* EXCLUDE (rental_day))::VARCHAR FROM (${daily_report}))
    ON COLUMNS(* EXCLUDE (rental_day)) INTO NAME figure VALUE published
),
new AS (
    UNPIVOT (
        SELECT rental_day, COLUMNS(* EXCLUDE (rental_day))::VARCHAR FROM (${refresh_daily_report})
    )
    ON COLUMNS(* EXCLUDE (rental_day)) INTO NAME figure VALUE revised
)
SELECT rental_day, figure, published, revised
FROM old FULL JOIN new USING (rental_day, figure)
WHERE published IS DISTINCT FROM revised
