SELECT * FROM d_date
