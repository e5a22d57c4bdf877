SELECT account_id, skinid FROM owned_skins
