SELECT rental_day, 100 * late_returns // total_rentals AS percentage_late_returns
FROM (${daily_duration_stats})
