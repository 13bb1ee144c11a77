WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest(['email', 'address']) AS kind,
           lower(trim(unnest([email, address]), ' ' || chr(9) || chr(10) || chr(13))) AS contact
    FROM exported_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY customer_id
