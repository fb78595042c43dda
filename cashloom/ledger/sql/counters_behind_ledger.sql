SELECT c.role, companyno, c.division_key, counter_value, max(number) AS highest_used,
       count(*) FILTER (number > counter_value) AS numbers_ahead, if(numbers_ahead > 0, 'BEHIND', 'OK') AS status
FROM counters c
LEFT JOIN used_numbers u ON u.role = c.role AND u.company = c.companyno::VARCHAR AND u.division_key = c.division_key
WHERE NOT conflicting
GROUP BY c.role, companyno, c.division_key, counter_value
