SELECT * FROM matched_addresses
