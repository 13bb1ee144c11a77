SELECT product_supplier_id, product_id, supplier_id,
       strftime(drop_date, 'product_suppliers/year=%Y/month=%m/day=%d') AS folder
FROM exported_links
