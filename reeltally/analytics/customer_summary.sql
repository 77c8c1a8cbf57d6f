WITH favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, name AS favourite_category
    FROM rental JOIN inventory USING (inventory_id)
                JOIN film_category USING (film_id) JOIN category USING (category_id)
    WHERE name IS NOT NULL
    GROUP BY 1, 2
    ORDER BY 1, count(DISTINCT rental_id) DESC, 2
)
SELECT customer_id,
       count(rental_id) AS rentals,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue,
       min(rental_date)::DATE AS first_day,
       max(rental_date)::DATE AS last_day,
       count(DISTINCT film_id) AS films,
       count(*) FILTER (date_sub('day', rental_date, return_date) > rental_duration) AS late_returns,
       favourite_category
FROM renter LEFT JOIN rental USING (customer_id) LEFT JOIN favourites USING (customer_id)
LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY 1) USING (rental_id)
LEFT JOIN (FROM inventory JOIN film USING (film_id)) USING (inventory_id)
GROUP BY customer_id, favourite_category
