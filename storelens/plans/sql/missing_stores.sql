SELECT pc_number, store FROM store_master WHERE pc_number NOT IN (SELECT pc_number FROM sales_day)
