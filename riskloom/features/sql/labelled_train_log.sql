SELECT txn_train.*, target FROM txn_train LEFT JOIN (${verdicts}) USING (customer_id, event_id)
