SELECT price_id, price_value, effective_date, expiry_date FROM stored_prices WHERE is_current
