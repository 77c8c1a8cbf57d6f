WITH paths AS (
    SELECT rental_date,
           (SELECT count(*) FROM payment p WHERE p.rental_id = r.rental_id) AS payments,
           (SELECT count(*) FROM inventory i JOIN film USING (film_id)
            WHERE i.inventory_id = r.inventory_id) AS films,
           (SELECT count(*)
            FROM inventory i JOIN film_category USING (film_id) JOIN category USING (category_id)
            WHERE i.inventory_id = r.inventory_id) AS categories,
           (SELECT count(*) FROM renter c WHERE c.customer_id = r.customer_id) AS customers,
           (SELECT count(*) FROM renter c JOIN address USING (address_id) JOIN city USING (city_id)
            WHERE c.customer_id = r.customer_id) AS cities,
           (SELECT count(*) FROM staff s WHERE s.staff_id = r.staff_id) AS clerks
    FROM rental r
)
SELECT rental_date::DATE AS rental_day,
       count(*) AS rentals,
       count(*) FILTER (payments = 0) AS unpaid,
       count(*) FILTER (payments > 1) AS multi_paid,
       sum(greatest(payments, 1))::BIGINT AS reported_rentals,
       sum(films)::BIGINT AS with_film,
       sum(categories)::BIGINT AS category_rows,
       sum(customers)::BIGINT AS with_customer,
       sum(cities)::BIGINT AS with_city,
       sum(clerks)::BIGINT AS with_staff,
       CASE 0 WHEN with_film THEN 'film' WHEN category_rows THEN 'category'
              WHEN with_city THEN 'city' WHEN with_staff THEN 'staff' END AS blanked_from
FROM paths
GROUP BY 1
