SELECT supplier_id, supplier_name, contact_info
FROM exported_suppliers SEMI JOIN exported_links USING (supplier_id)
