WITH days AS (${daily_revenue})
SELECT today.rental_day,
       today.total_rentals,
       coalesce(earlier.total_rentals, 0) AS previous_day,
       coalesce(today.total_rentals - earlier.total_rentals, 0) AS rental_difference
FROM days today ASOF LEFT JOIN days earlier ON today.rental_day > earlier.rental_day
