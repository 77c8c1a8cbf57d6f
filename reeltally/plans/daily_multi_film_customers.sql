SELECT rental_day, count(*) AS total_customers_renting_more_than_one_movie_per_day
FROM (${stream_multi_film_customers})
GROUP BY 1
