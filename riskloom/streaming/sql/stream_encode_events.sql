SELECT customer_id, event_id, hour, weekday, log_amt, device_missing, browser_missing,
       timezone_missing, voip_flag, rdp_flag, compromised_flag,
       COLUMNS('_freq\z'), COLUMNS('_is_rare\z'), COLUMNS('_te\z')
FROM (${matrices})
WHERE split = 'test'
