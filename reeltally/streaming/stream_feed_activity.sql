SELECT date_trunc('hour', changed_at) AS hour_start,
       count(rental_date) FILTER (op = 'I') AS inserts,
       count(rental_date) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes,
       count(*) - inserts - updates - deletes AS invalid,
       count(*) FILTER (op IN ('I', 'U') AND rental_date::DATE < changed_at::DATE) AS backdated
FROM (SELECT DISTINCT * FROM rental_feed)
GROUP BY 1
