SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM ${plays} WHERE user_id IS NOT NULL GROUP BY ALL
