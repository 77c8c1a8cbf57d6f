WITH loans AS (
    SELECT rental_date, rental_duration, date_sub('day', rental_date, return_date) AS held
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)
SELECT rental_date::DATE AS rental_day,
       count(*) AS total_rentals,
       -- Hundredths in integer arithmetic, rounded half away from zero.
       ((sign(sum(held)) * ((200 * abs(sum(held)) + count(held)) // (2 * count(held))))::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_rental_duration,
       count(*) FILTER (held = rental_duration) AS returned_on_time,
       count(*) FILTER (held > rental_duration) AS late_returns
FROM loans
GROUP BY 1
