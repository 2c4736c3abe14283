SELECT * FROM dispatch_headers WHERE doc_type = 'WGTH'
