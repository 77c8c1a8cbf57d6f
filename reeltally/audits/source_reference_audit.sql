WITH children(link, id) AS (
    SELECT 'rental.inventory_id', inventory_id FROM rental
    UNION ALL SELECT 'rental.customer_id', customer_id FROM rental
    UNION ALL SELECT 'rental.staff_id', staff_id FROM rental
    UNION ALL SELECT 'payment.rental_id', rental_id FROM payment
    UNION ALL SELECT 'inventory.film_id', film_id FROM inventory
    UNION ALL SELECT 'film_category.film_id', film_id FROM film_category
    UNION ALL SELECT 'film_category.category_id', category_id FROM film_category
    UNION ALL SELECT 'renter.address_id', address_id FROM renter
    UNION ALL SELECT 'address.city_id', city_id FROM address
),
parents(link, id) AS (
    SELECT 'rental.inventory_id', inventory_id FROM inventory
    UNION ALL SELECT 'rental.customer_id', customer_id FROM renter
    UNION ALL SELECT 'rental.staff_id', staff_id FROM staff
    UNION ALL SELECT 'payment.rental_id', rental_id FROM rental
    UNION ALL SELECT 'inventory.film_id', film_id FROM film
    UNION ALL SELECT 'film_category.film_id', film_id FROM film
    UNION ALL SELECT 'film_category.category_id', category_id FROM category
    UNION ALL SELECT 'renter.address_id', address_id FROM address
    UNION ALL SELECT 'address.city_id', city_id FROM city
),
orphans AS (SELECT * FROM children ANTI JOIN parents USING (link, id) WHERE id IS NOT NULL),
unused AS (SELECT * FROM parents ANTI JOIN children USING (link, id))
SELECT name AS link,
       (SELECT count(*) FROM children c WHERE c.link = name) AS child_rows,
       (SELECT count(*) FROM children c WHERE c.link = name AND id IS NULL) AS null_rows,
       (SELECT count(*) FROM orphans o WHERE o.link = name) AS orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans o WHERE o.link = name) AS orphan_keys,
       (SELECT count(*) FROM unused u WHERE u.link = name) AS unused_parents
FROM unnest([
    'rental.inventory_id', 'rental.customer_id', 'rental.staff_id', 'payment.rental_id',
    'inventory.film_id', 'film_category.film_id', 'film_category.category_id',
    'renter.address_id', 'address.city_id'
]) links(name)
