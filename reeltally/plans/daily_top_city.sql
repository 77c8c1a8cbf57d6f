SELECT DISTINCT ON (rental_day)
       rental_date::DATE AS rental_day, city AS city_with_most_customers, count(*) AS total_customers
FROM rental JOIN renter USING (customer_id) JOIN address USING (address_id) JOIN city USING (city_id)
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2 NULLS LAST
