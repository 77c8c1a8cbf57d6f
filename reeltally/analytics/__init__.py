"""Analytics beyond the daily report: by period, city, staff, customer, film and inventory item."""
