"""DataFrame operators for registry cleaning, geocoding and record linkage."""
