SELECT DISTINCT ON (rental_day) rental_date::DATE AS rental_day, title AS most_rented_movie
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY 1, 2
ORDER BY 1, count(*) DESC, 2 NULLS LAST
