WITH facts AS (
    SELECT city_id, rental_date::DATE AS rental_day, city, customer_id, paid, film_id, title,
           date_sub('day', rental_date, return_date) > rental_duration AS late
    FROM rental JOIN renter USING (customer_id)
                JOIN address USING (address_id) JOIN city USING (city_id)
    LEFT JOIN (SELECT rental_id, sum(amount) AS paid FROM payment GROUP BY 1) USING (rental_id)
    LEFT JOIN (FROM inventory JOIN film USING (film_id)) USING (inventory_id)
),
titles AS (
    SELECT DISTINCT ON (city_id, rental_day) city_id, rental_day, title AS most_rented_movie
    FROM facts WHERE film_id IS NOT NULL
    GROUP BY 1, 2, 3
    ORDER BY 1, 2, count(*) DESC, 3 NULLS LAST
)
SELECT city_id, rental_day, city,
       count(*) AS rentals,
       coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(rentals - lag(rentals) OVER (PARTITION BY city_id ORDER BY rental_day), 0)
           AS rental_difference,
       count(DISTINCT customer_id) AS customers,
       count(*) FILTER (late) AS late_returns,
       most_rented_movie
FROM facts LEFT JOIN titles USING (city_id, rental_day)
GROUP BY city_id, rental_day, city, most_rented_movie
