SELECT DISTINCT ON (payment_id)
       payment_id, amount, r.rental_id AS suggested_rental_id, rental_date::DATE AS rental_day
FROM (FROM payment ANTI JOIN rental USING (rental_id)) p
LEFT JOIN rental r ON r.customer_id = p.customer_id AND rental_date <= payment_date
ORDER BY payment_id, rental_date DESC, r.rental_id DESC
