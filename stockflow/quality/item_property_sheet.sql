WITH properties(position, heading, prop_name) AS (
    VALUES (1, 'cost_class', '费用系数'), (2, 'process_class', '工艺分类'), (3, 'packing', '包装规格'),
           (4, 'net_weight', '净重'), (5, 'colour', '颜色'), (6, 'note', '备注')
), cells AS (
    SELECT item_id, position, heading, min(trim(prop_value, ' ')) AS value,
           count(DISTINCT trim(prop_value, ' ')) AS variants
    FROM item_master JOIN properties USING (prop_name)
    WHERE kind = 'item_props' AND trim(prop_value, ' ') <> ''
    GROUP BY ALL
)
SELECT item_id, min(value) FILTER (position = 1) AS cost_class, min(value) FILTER (position = 2) AS process_class,
       min(value) FILTER (position = 3) AS packing, min(value) FILTER (position = 4) AS net_weight,
       min(value) FILTER (position = 5) AS colour, min(value) FILTER (position = 6) AS note,
       coalesce(string_agg(heading, ',' ORDER BY position) FILTER (variants > 1), '') AS conflicts
FROM (SELECT DISTINCT item_id FROM item_master WHERE kind = 'materials' AND item_id IS NOT NULL)
LEFT JOIN cells USING (item_id)
GROUP BY item_id
