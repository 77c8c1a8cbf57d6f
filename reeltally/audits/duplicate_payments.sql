SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, rental_id, amount, payment_date
FROM payment
WHERE rental_id IS NOT NULL AND payment_date IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY rental_id, amount ORDER BY payment_date, payment_id)
QUALIFY payment_date <= lag(payment_date) OVER alike + INTERVAL 60 SECOND
