-- `reach` is the number of blocks that a day fills before the first one that has no row for it.
WITH duration AS (${daily_duration_stats}),
     top_category AS (${daily_top_category}),
     top_city AS (${daily_top_city}),
     top_staff AS (${daily_top_staff}),
     days AS (
         SELECT revenue.*,
                change.rental_difference,
                CASE WHEN rental_day NOT IN (SELECT rental_day FROM duration) THEN 0
                     WHEN rental_day NOT IN (SELECT rental_day FROM top_category) THEN 1
                     WHEN rental_day NOT IN (SELECT rental_day FROM top_city) THEN 3
                     WHEN rental_day IN (SELECT rental_day FROM top_staff) THEN 8
                     ELSE 6 END AS reach
         FROM (${daily_revenue}) revenue JOIN (${daily_rental_change}) change USING (rental_day)
     )
SELECT d.rental_day, d.total_rentals, rental_difference,
       total_revenue, max_paid_amount, min_paid_amount,
       avg_rental_duration, returned_on_time, late_returns,
       100 * late_returns // duration.total_rentals AS percentage_late_returns,
       top_category.* EXCLUDE (rental_day),
       bottom.* EXCLUDE (rental_day),
       most_rented_movie, city_with_most_customers,
       rating.* EXCLUDE (rental_day),
       activity.total_customers, total_active_customers,
       active_customers_percentage AS active_customers_perc,
       coalesce(multi.total_customers_renting_more_than_one_movie_per_day, 0)
           AS total_customers_renting_more_than_one_movie_per_day,
       top_staff.* EXCLUDE (rental_day)
FROM days d
LEFT JOIN duration ON duration.rental_day = d.rental_day
LEFT JOIN top_category ON top_category.rental_day = d.rental_day AND reach >= 2
LEFT JOIN (${daily_bottom_category}) bottom ON bottom.rental_day = d.rental_day AND reach >= 2
LEFT JOIN (${daily_top_film}) title ON title.rental_day = d.rental_day AND reach >= 3
LEFT JOIN top_city ON top_city.rental_day = d.rental_day AND reach >= 4
LEFT JOIN (${daily_top_rating}) rating ON rating.rental_day = d.rental_day AND reach >= 5
LEFT JOIN (${daily_customer_activity}) activity ON activity.rental_day = d.rental_day AND reach >= 6
LEFT JOIN top_staff ON top_staff.rental_day = d.rental_day AND reach >= 7
LEFT JOIN (${daily_multi_film_customers}) multi ON multi.rental_day = d.rental_day AND reach >= 8
