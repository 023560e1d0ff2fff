"""DuckDB reference query for customer identity resolution."""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE
accounts AS (
    SELECT customer_id, email, phone_number
    FROM (FROM customer_feed UNION ALL BY NAME FROM stored_customers) WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM accounts
    UNION
    SELECT customer_id, 'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')
    FROM accounts),
links AS (
    SELECT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)),
reach(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM accounts
    UNION
    SELECT r.customer_id, l.other FROM reach r JOIN links l ON l.customer_id = r.reached)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
