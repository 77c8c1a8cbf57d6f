WITH calendar AS (
    SELECT unnest(generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM rental
),
loans AS (
    FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    WHERE return_date IS NULL OR return_date >= rental_date
),
states AS (
    SELECT *, (calendar_day + 1)::TIMESTAMP AS closing,
           rental_date < closing AND (return_date IS NULL OR return_date >= closing) AS is_open
    FROM calendar LEFT JOIN loans
      ON calendar_day BETWEEN rental_date::DATE AND coalesce(return_date::DATE, 'infinity')
)
SELECT calendar_day,
       count(*) FILTER (rental_date::DATE = calendar_day) AS went_out,
       count(*) FILTER (return_date::DATE = calendar_day) AS came_back,
       count(*) FILTER (is_open) AS open_rentals,
       count(*) FILTER (is_open AND date_sub('day', rental_date, closing) > rental_duration)
           AS overdue_rentals
FROM states
GROUP BY 1
