SELECT address, status, calls, lat, lon FROM resolved_addresses
