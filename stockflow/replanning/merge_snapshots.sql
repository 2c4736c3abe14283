-- uses: base_plan
WITH edited AS (
    SELECT side, batch, work_order, CASE WHEN op <> 'delete' THEN struct_pack(order_type, plan_start) END AS plan
    FROM batch_edits
    WHERE batch IS NOT NULL AND work_order IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY side, batch, work_order ORDER BY edited_at DESC, edit_id DESC)
), versions AS (
    SELECT batch, work_order, b.plan AS base,
           if(p.side IS NULL, b.plan, p.plan) AS ours, if(o.side IS NULL, b.plan, o.plan) AS theirs
    FROM (SELECT batch, work_order, struct_pack(order_type, plan_start) AS plan FROM base_plan) b
    FULL JOIN (SELECT * FROM edited WHERE side = 'plant') p USING (batch, work_order)
    FULL JOIN (SELECT * FROM edited WHERE side = 'office') o USING (batch, work_order)
), decided AS (
    SELECT *, ours IS DISTINCT FROM base AS we_changed, theirs IS DISTINCT FROM base AS they_changed,
           CASE WHEN we_changed AND they_changed THEN if(ours IS DISTINCT FROM theirs, 'conflict', 'both')
                WHEN we_changed THEN 'ours' WHEN they_changed THEN 'theirs' ELSE 'unchanged' END AS outcome,
           if(outcome = 'theirs', theirs, ours) AS merged
    FROM versions
    WHERE coalesce(base, ours, theirs) IS NOT NULL
)
SELECT batch, work_order, outcome, merged IS NOT NULL AS is_present,
       merged.order_type AS order_type, merged.plan_start AS plan_start
FROM decided
