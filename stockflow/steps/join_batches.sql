SELECT * FROM receipt_lines JOIN batches USING (batch)
