SELECT * EXCLUDE (changed_at) FROM {{changed_tests}}
