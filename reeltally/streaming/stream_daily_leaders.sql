SELECT replace(summary, 'top_', '') AS ranking, rental_day, label, figure AS rentals
FROM (${stage_daily_summaries})
WHERE starts_with(summary, 'top_')
