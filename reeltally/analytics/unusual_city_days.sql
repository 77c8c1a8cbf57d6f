WITH grid AS (
    SELECT city_id, unnest((
        SELECT generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY)
        FROM rental
    ))::DATE AS calendar_day
    FROM city
),
counts AS (
    SELECT city_id, calendar_day, isodow(calendar_day) AS weekday, count(rental_id) AS rentals
    FROM grid LEFT JOIN (
        SELECT city_id, rental_date::DATE AS calendar_day, rental_id
        FROM rental JOIN renter USING (customer_id) JOIN address USING (address_id)
    ) USING (city_id, calendar_day)
    GROUP BY 1, 2
),
norms AS (
    SELECT city_id, weekday, median(rentals::DOUBLE) AS usual_rentals, mad(rentals::DOUBLE) AS spread
    FROM counts GROUP BY 1, 2
)
SELECT city_id, calendar_day, rentals, usual_rentals, spread,
       (rentals - usual_rentals) / greatest(spread, 1) AS score
FROM counts JOIN norms USING (city_id, weekday)
WHERE abs(score) > 4
