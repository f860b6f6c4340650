SELECT * FROM cycle_checks
