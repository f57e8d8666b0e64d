coalesce(strftime(try_strptime(hour_key, '%Y%m%d%H'), '%Y%m%d%H') = hour_key
         AND hour_key >= '0001', false)
