SELECT level, count(*) AS users FROM stored_users GROUP BY level
