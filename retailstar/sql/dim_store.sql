SELECT * FROM d_store
