WITH labels(dimension, id, label) AS (
    SELECT 'film', film_id, title FROM film
    UNION ALL SELECT 'category', category_id, name FROM category
    UNION ALL SELECT 'city', city_id, city FROM city
    UNION ALL SELECT 'staff', staff_id, concat(first_name, ' ', last_name) FROM staff
),
reached(dimension, id, rental_id) AS (
    SELECT 'film', film_id, rental_id FROM rental JOIN inventory USING (inventory_id)
    UNION ALL
    SELECT 'category', category_id, rental_id
    FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
    UNION ALL
    SELECT 'city', city_id, rental_id
    FROM rental JOIN renter USING (customer_id) JOIN address USING (address_id)
    UNION ALL
    SELECT 'staff', staff_id, rental_id FROM rental
)
SELECT dimension,
       translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS plain_label,
       count(DISTINCT id) AS ids,
       count(DISTINCT label) AS spellings,
       count(DISTINCT rental_id) AS rentals
FROM labels LEFT JOIN reached USING (dimension, id)
WHERE label IS NOT NULL
GROUP BY 1, 2
HAVING ids > 1
