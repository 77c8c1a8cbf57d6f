SELECT r.rental_id, rental_date, r.customer_id
FROM rental r ANTI JOIN payment p
  ON p.rental_id = r.rental_id AND amount > 0
 AND payment_date BETWEEN rental_date - INTERVAL 24 HOUR AND rental_date + INTERVAL 24 HOUR
