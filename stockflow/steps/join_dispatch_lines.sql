SELECT l.*, h.doc_type, h.shift_id FROM dispatch_lines l JOIN dispatch_headers h USING (store, site, header_id)
