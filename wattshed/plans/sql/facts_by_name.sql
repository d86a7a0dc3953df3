SELECT * FROM capacity_per_municipality
