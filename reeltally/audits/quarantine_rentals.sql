WITH faults(rental_id, reason) AS (
    SELECT rental_id, 'no_film'
    FROM rental ANTI JOIN (FROM inventory JOIN film USING (film_id)) USING (inventory_id)
    UNION ALL
    SELECT rental_id, 'no_category'
    FROM rental ANTI JOIN (
        FROM inventory JOIN film_category USING (film_id) JOIN category USING (category_id)
    ) USING (inventory_id)
    UNION ALL
    SELECT rental_id, 'no_customer' FROM rental ANTI JOIN renter USING (customer_id)
    UNION ALL
    SELECT rental_id, 'no_city'
    FROM rental ANTI JOIN (
        FROM renter JOIN address USING (address_id) JOIN city USING (city_id)
    ) USING (customer_id)
    UNION ALL
    SELECT rental_id, 'no_staff' FROM rental ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT rental_id, 'returned_before_rented' FROM rental WHERE return_date < rental_date
    UNION ALL
    SELECT rental_id, 'double_scan' FROM rental
    QUALIFY rental_id > min(rental_id) OVER (
        PARTITION BY rental_date, return_date, inventory_id, customer_id, staff_id
    )
)
SELECT rental_id, reason, rental_date::DATE AS rental_day FROM faults JOIN rental USING (rental_id)
