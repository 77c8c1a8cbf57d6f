WITH ids(table_name, id) AS (
    SELECT 'rental', rental_id FROM rental
    UNION ALL SELECT 'payment', payment_id FROM payment
    UNION ALL SELECT 'inventory', inventory_id FROM inventory
    UNION ALL SELECT 'film', film_id FROM film
    UNION ALL SELECT 'category', category_id FROM category
    UNION ALL SELECT 'renter', customer_id FROM renter
    UNION ALL SELECT 'address', address_id FROM address
    UNION ALL SELECT 'city', city_id FROM city
    UNION ALL SELECT 'staff', staff_id FROM staff
)
SELECT table_name,
       count(times) AS table_rows,
       count(DISTINCT id) AS distinct_keys,
       count(times) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (times > 1) AS repeated_keys
FROM unnest(['rental', 'payment', 'inventory', 'film', 'category', 'renter', 'address', 'city',
             'staff']) AS listed(table_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS times FROM ids)
USING (table_name)
GROUP BY 1
