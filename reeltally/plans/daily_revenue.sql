SELECT rental_date::DATE AS rental_day,
       count(*) AS total_rentals,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_revenue,
       coalesce(max(amount), 0)::DECIMAL(12, 2) AS max_paid_amount,
       coalesce(min(amount), 0)::DECIMAL(12, 2) AS min_paid_amount
FROM rental LEFT JOIN payment USING (rental_id)
GROUP BY 1
