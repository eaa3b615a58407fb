-- DuckDB has no NFKD; this covers accents, Latin-1 and full-width forms.
trim(regexp_replace(regexp_replace(
    translate(
        strip_accents(replace(replace(replace($1, '¼', '14'), '½', '12'), '¾', '34')),
        'ªº¹²³´¨¯¸' || chr(160) || array_to_string([chr(code::INTEGER) FOR code IN range(65281, 65375)], ''),
        'ao123     ' || array_to_string([chr(code::INTEGER) FOR code IN range(33, 127)], '')),
    '[^A-Za-z0-9\t-\r\x1c-\x20]', '', 'g'), '[\t-\r\x1c-\x20]+', ' ', 'g'), ' ')
