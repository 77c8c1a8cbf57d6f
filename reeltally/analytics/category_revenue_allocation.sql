WITH paid AS (
    SELECT rental_id, rental_date::DATE AS rental_day, inventory_id,
           (coalesce(sum(amount), 0) * 100)::BIGINT AS cents
    FROM rental LEFT JOIN payment USING (rental_id)
    GROUP BY ALL
),
links AS (SELECT DISTINCT * FROM film_category JOIN category USING (category_id)),
parts AS (
    SELECT *,
           count(*) OVER (PARTITION BY rental_id) AS ways,
           row_number() OVER (PARTITION BY rental_id ORDER BY category_id) AS place,
           sign(cents) * (abs(cents) // ways + (place <= abs(cents) % ways)::INT) AS part
    FROM paid LEFT JOIN inventory USING (inventory_id) LEFT JOIN links USING (film_id)
)
SELECT rental_day, category_id, name,
       (sum(part)::BIGINT * 0.01)::DECIMAL(22, 2) AS allocated_revenue,
       (sum(cents)::BIGINT * 0.01)::DECIMAL(22, 2) AS unsplit_revenue
FROM parts
GROUP BY ALL
