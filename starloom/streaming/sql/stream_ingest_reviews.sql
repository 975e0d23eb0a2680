SELECT * FROM ({{load_reviews}}) EXCEPT ALL SELECT * FROM landed_reviews
