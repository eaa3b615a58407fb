SELECT address FROM address_counts ANTI JOIN logged_calls ON query_text = lower(address) AND status != 'error'
