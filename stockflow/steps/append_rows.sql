SELECT * FROM picks
