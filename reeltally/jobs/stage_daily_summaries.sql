SELECT 'revenue' AS summary, rental_day, NULL::VARCHAR AS label, total_rentals AS figure
FROM (${daily_revenue})
UNION ALL SELECT 'duration', rental_day, NULL, total_rentals FROM (${daily_duration_stats})
UNION ALL SELECT 'customers', rental_day, NULL, total_customers FROM (${daily_customer_activity})
UNION ALL SELECT 'multi_film', day, NULL, figure FROM (${daily_multi_film_customers}) t(day, figure)
UNION ALL SELECT 'top_category', * FROM (${daily_top_category})
UNION ALL SELECT 'bottom_category', * FROM (${daily_bottom_category})
UNION ALL SELECT 'top_rating', * FROM (${daily_top_rating})
UNION ALL SELECT 'top_city', * FROM (${daily_top_city})
UNION ALL SELECT 'top_staff', * FROM (${daily_top_staff}) WHERE rental_day IS NOT NULL
UNION ALL SELECT 'top_film', * FROM (
    SELECT DISTINCT ON (rental_day) rental_date::DATE AS rental_day, title, count(*)
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    GROUP BY 1, 2
    ORDER BY 1, 3 DESC, 2 NULLS LAST
)
