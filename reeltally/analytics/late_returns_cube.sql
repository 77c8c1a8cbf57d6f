WITH loans AS (
    SELECT date_trunc('month', rental_date)::DATE AS month_start, rating, city_id, rental_duration,
           date_sub('day', rental_date, return_date) AS held
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    LEFT JOIN (FROM renter JOIN address USING (address_id) JOIN city USING (city_id))
        USING (customer_id)
)
SELECT grouping(month_start, rating, city_id)::INTEGER AS rolled_up, month_start, rating, city_id,
       count(*) AS rentals,
       count(*) FILTER (held IS NULL) AS unreturned,
       count(*) FILTER (held < rental_duration) AS returned_early,
       count(*) FILTER (held = rental_duration) AS returned_on_time,
       count(*) FILTER (held > rental_duration) AS late_returns,
       ((sign(sum(held)) * ((200 * abs(sum(held)) + count(held)) // (2 * count(held))))::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_rental_duration
FROM loans
GROUP BY CUBE (month_start, rating, city_id)
HAVING rentals > 0
