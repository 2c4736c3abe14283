SELECT * FROM receipt_headers WHERE doc_type IN ('CJ_RK_OTHER', 'WGRK')
