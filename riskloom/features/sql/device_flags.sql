SELECT file_no, customer_id, event_id, device_missing, browser_missing, timezone_missing,
       voip_flag, rdp_flag, compromised_flag
FROM (${row_features})
WHERE split = 'train'
