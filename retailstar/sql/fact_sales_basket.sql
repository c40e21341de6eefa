SELECT * FROM basket
