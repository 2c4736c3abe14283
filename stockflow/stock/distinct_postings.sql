SELECT * FROM receipt_postings
QUALIFY 1 = row_number() OVER (PARTITION BY posting_id ORDER BY store = 'live' DESC)
