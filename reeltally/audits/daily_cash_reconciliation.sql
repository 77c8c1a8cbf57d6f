WITH paid AS (
    SELECT amount, payment_date::DATE AS paid_on, rental_date::DATE AS rented_on
    FROM payment LEFT JOIN rental USING (rental_id)
),
days(book_day) AS (SELECT rental_date::DATE FROM rental UNION SELECT paid_on FROM paid),
booked AS (SELECT rented_on, sum(amount) AS revenue FROM paid GROUP BY 1),
cash AS (
    SELECT paid_on,
           sum(amount) FILTER (rented_on IS NOT NULL) AS known,
           sum(amount) FILTER (rented_on IS NULL) AS stray
    FROM paid GROUP BY 1
)
SELECT book_day,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS reported_revenue,
       coalesce(known, 0)::DECIMAL(22, 2) AS matched_cash,
       coalesce(stray, 0)::DECIMAL(22, 2) AS unmatched_cash,
       (reported_revenue - matched_cash)::DECIMAL(22, 2) AS timing_difference
FROM days
LEFT JOIN booked ON rented_on = book_day
LEFT JOIN cash ON paid_on IS NOT DISTINCT FROM book_day
