-- Records holding every required field.
SELECT * FROM user_records WHERE id IS NOT NULL AND age IS NOT NULL AND income IS NOT NULL AND gender IS NOT NULL AND registration_date IS NOT NULL AND last_login IS NOT NULL AND purchase_history IS NOT NULL AND NOT isnan(income)
