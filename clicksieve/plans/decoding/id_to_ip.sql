SELECT DISTINCT user_id, format('172.10.{}.{}', user_id // 255, user_id % 255) AS ip
FROM events
WHERE user_id >= 0
