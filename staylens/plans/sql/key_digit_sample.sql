SELECT DISTINCT key_nrd, nrd_visitlink FROM stays
WHERE substr(CAST(key_nrd AS VARCHAR), 8, 2) = '13'
