SELECT * EXCLUDE (cycle), false AS skipped FROM cycle_checks WHERE cycle = 1 AND check_name NOT LIKE '%fact%'
UNION ALL
SELECT check_name, 'warn', NULL, NULL, NULL, '', true FROM cycle_checks WHERE cycle = 1 AND check_name LIKE '%fact%'
