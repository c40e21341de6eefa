SELECT * FROM d_supplier
