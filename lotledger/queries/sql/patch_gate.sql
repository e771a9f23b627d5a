SELECT * FROM update_verdicts
