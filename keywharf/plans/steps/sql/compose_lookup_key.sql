SELECT city, country, city || ', ' || country AS lookup_key FROM city_requests
