WITH items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date) AS checkout, film_id
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS checkouts FROM items)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS together,
       a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       together * (SELECT max(checkout) FROM items) / (a.checkouts * b.checkouts) AS lift
FROM counted a JOIN counted b ON a.checkout = b.checkout AND a.film_id < b.film_id
GROUP BY 1, 2, 4, 5
HAVING together >= 2
