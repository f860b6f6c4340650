SELECT * EXCLUDE (cycle) FROM cycle_checks WHERE cycle = 1
