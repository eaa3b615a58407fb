SELECT * FROM cleaned_table
