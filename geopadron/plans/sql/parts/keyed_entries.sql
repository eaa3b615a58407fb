SELECT *, upper(normalized(address)) AS match_key FROM gazetteer WHERE address IS NOT NULL AND on_globe(lat, lon)
