WITH labelled(ranking, rental_date, label) AS (
    SELECT unnest(['top_category', 'bottom_category']), rental_date, name
    FROM rental JOIN inventory USING (inventory_id)
                JOIN film_category USING (film_id) JOIN category USING (category_id)
    UNION ALL
    SELECT unnest(['top_film', 'top_rating']), rental_date, unnest([title, rating])
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    UNION ALL
    SELECT 'top_city', rental_date, city
    FROM rental JOIN renter USING (customer_id)
                JOIN address USING (address_id) JOIN city USING (city_id)
    UNION ALL
    SELECT 'top_staff', rental_date, concat(first_name, ' ', last_name)
    FROM rental JOIN staff USING (staff_id)
),
firsts AS (
    SELECT ranking, rental_date::DATE AS rental_day, label, count(*) AS rentals
    FROM labelled
    GROUP BY 1, 2, 3
    QUALIFY rank() OVER (
        PARTITION BY ranking, rental_day ORDER BY if(ranking = 'bottom_category', rentals, -rentals)
    ) = 1
)
SELECT *, count(*) OVER (PARTITION BY ranking, rental_day) AS tied_labels
FROM firsts
QUALIFY tied_labels > 1
