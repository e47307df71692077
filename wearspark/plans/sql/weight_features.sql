SELECT * FROM weigh_ins
