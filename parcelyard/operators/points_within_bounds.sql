SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30
