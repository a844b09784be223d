SELECT DISTINCT key_nrd, nrd_visitlink, nrd_daystoevent, dmonth, dispuniform
FROM stays WHERE dmonth NOT IN (1, 12) AND dispuniform <> 20
