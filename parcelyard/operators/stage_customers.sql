SELECT DISTINCT customer_id, customer_unique_id, CASE WHEN customer_zip_code_prefix IS NULL OR regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS customer_zip_code_prefix,
  customer_city, customer_state FROM customers
