"""DataFrame operators: names, keys, matching joins, synonyms and reports."""
