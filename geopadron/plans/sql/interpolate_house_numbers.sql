SELECT * FROM interpolated_houses
