SELECT * FROM airport_mart
