SELECT * FROM receipt_postings
