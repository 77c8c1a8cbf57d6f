SELECT customer_id, rental_date::DATE AS rental_day
FROM rental JOIN renter USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
GROUP BY 1, 2
HAVING count(DISTINCT film_id) > 1
