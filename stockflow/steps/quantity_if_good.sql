-- uses: lookup_zone
SELECT store, posting_id, qty, if(ng_flag = '0', qty, 0)::DECIMAL(18, 4) AS good_qty FROM lookup_zone
