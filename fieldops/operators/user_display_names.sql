-- Printed display name and test-account flag of every user.
SELECT id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS display_name,
       coalesce(lower(rtrim(first_name)) = 'test', false) AS is_test
FROM users
