SELECT account_id, miniid FROM owned_minis
