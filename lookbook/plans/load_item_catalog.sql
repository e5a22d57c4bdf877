SELECT id, name, type, subtype, rarity, skin, chat, notrade FROM catalogue
