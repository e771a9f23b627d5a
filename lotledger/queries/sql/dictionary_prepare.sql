SELECT * FROM winning_entries
