WITH charges AS (
    SELECT payment_id, rental_id, rental_date::DATE AS rental_day, amount,
           date_sub('day', rental_date, return_date) - coalesce(rental_duration, 0) AS days_over,
           abs(epoch_us(payment_date) - epoch_us(rental_date))
               <= abs(epoch_us(payment_date) - epoch_us(return_date)) AS at_checkout,
           if(days_over > 0 AND at_checkout IS NOT TRUE, days_over, 0) AS days_late,
           if(rental_duration IS NOT NULL, (amount * 100)::BIGINT // nullif(days_late, 0), NULL)
               AS cents_a_day
    FROM payment JOIN rental USING (rental_id)
    LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    WHERE amount > 0
)
SELECT payment_id, rental_id, rental_day, amount, days_late,
       greatest(
           quantile_disc(amount, 0.5) FILTER (days_late = 0) OVER (PARTITION BY rental_day),
           (quantile_disc(cents_a_day, 0.5) OVER () * 0.01)::DECIMAL(12, 2) * nullif(days_late, 0)
       )::DECIMAL(22, 2) AS usual_amount
FROM charges
QUALIFY amount >= 10 * usual_amount
