SELECT DISTINCT ON (rental_day)
       rental_date::DATE AS rental_day,
       name AS least_rented_category,
       count(*) AS total_rentals_per_least_cat
FROM rental JOIN inventory USING (inventory_id)
            JOIN film_category USING (film_id) JOIN category USING (category_id)
GROUP BY 1, 2
ORDER BY 1, 3, 2 NULLS LAST
