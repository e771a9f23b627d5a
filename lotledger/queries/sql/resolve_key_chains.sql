SELECT *, final_key IS NULL AS endless FROM key_chains
