"""Registry and geocoding reports, implemented as DataFrame transformations."""
