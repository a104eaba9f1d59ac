SELECT kind, name AS entry_name, origin, matched FROM entries
