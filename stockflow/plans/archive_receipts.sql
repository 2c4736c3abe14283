-- uses: signed_ledger
SELECT * EXCLUDE (store, movement) FROM signed_ledger WHERE store = 'archive' AND movement = 'receipt'
