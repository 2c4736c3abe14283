SELECT l.*, h.doc_type, h.created_at FROM receipt_lines l JOIN receipt_headers h USING (store, site, header_id)
