SELECT * EXCLUDE (state) FROM user_states WHERE state = 'given'
