SELECT * FROM feed_matches
