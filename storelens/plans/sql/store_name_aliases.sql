-- Store-name spellings per point-of-sale table with the store master name
-- they resolve to: by letters-and-digits name key first, else by store number.
WITH facts AS (
    SELECT 'sales_day' AS table_name, store, pc_number FROM sales_day
    UNION ALL SELECT 'tender_lines', store, pc_number FROM tender_lines
    UNION ALL SELECT 'labor_lines', store, pc_number FROM labor_lines
    UNION ALL SELECT 'daypart_sales', store, pc_number FROM daypart_sales
    UNION ALL SELECT 'subcategory_sales', store, pc_number FROM subcategory_sales
    UNION ALL SELECT 'order_type_sales', store, pc_number FROM order_type_sales
),
names AS (
    SELECT k, arg_min(store, ordinal) AS name_store, arg_min(pc_number, ordinal) AS name_pc
    FROM (SELECT regexp_replace(lower(store), '[^\p{L}\p{N}]', '', 'g') AS k, store, pc_number, ordinal
          FROM store_master WHERE store IS NOT NULL)
    WHERE k <> ''
    GROUP BY k
),
pcs AS (
    SELECT pc_number, arg_min(store, ordinal) AS pc_store
    FROM store_master WHERE pc_number IS NOT NULL GROUP BY pc_number
),
resolved AS (
    SELECT f.table_name, f.store,
           coalesce(n.name_store, p.pc_store) AS canonical_store,
           CASE WHEN n.name_store IS NOT NULL THEN 'name' WHEN p.pc_store IS NOT NULL THEN 'pc_number' END
               AS matched_by,
           coalesce(n.name_pc IS NOT NULL AND n.name_pc <> f.pc_number, false) AS pc_conflict
    FROM facts f
    LEFT JOIN names n ON n.k = regexp_replace(lower(f.store), '[^\p{L}\p{N}]', '', 'g')
    LEFT JOIN pcs p ON p.pc_number = f.pc_number
)
SELECT table_name, store, canonical_store, matched_by,
       count(*) AS rows,
       sum(CASE WHEN canonical_store IS NOT NULL AND store IS DISTINCT FROM canonical_store THEN 1 ELSE 0 END)
           AS rows_renamed,
       sum(CASE WHEN pc_conflict THEN 1 ELSE 0 END) AS pc_conflicts
FROM resolved
GROUP BY table_name, store, canonical_store, matched_by
