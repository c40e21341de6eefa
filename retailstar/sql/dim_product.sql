SELECT * FROM d_product
