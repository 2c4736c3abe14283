SELECT * FROM batches WHERE order_type IN ('out_product', 'trial_product')
