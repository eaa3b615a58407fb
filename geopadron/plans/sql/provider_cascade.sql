SELECT * FROM cascaded_addresses
