SELECT * FROM receipt_lines
JOIN (SELECT org_id, owner_code, org_name, company_code, company_name FROM plant_master WHERE kind = 'orgs')
    USING (owner_code)
