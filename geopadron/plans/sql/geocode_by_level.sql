SELECT * FROM levelled_rows
