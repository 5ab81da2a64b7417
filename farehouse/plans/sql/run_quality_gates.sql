SELECT * FROM gates
