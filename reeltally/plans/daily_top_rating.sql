SELECT DISTINCT ON (rental_day)
       rental_date::DATE AS rental_day, rating AS most_rented_rating, count(*) AS rentals_per_rating
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2 NULLS LAST
