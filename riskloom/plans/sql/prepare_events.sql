${prepared_logs}
