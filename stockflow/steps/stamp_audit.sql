SELECT *, '1' AS validflag, 'root' AS tenant_id, TIMESTAMP '2026-08-01' AS create_date,
       'rbac_user_superuser' AS create_user, create_user AS valid_user, create_user AS using_user,
       create_user AS update_user,
       NULL::TIMESTAMP AS valid_date, NULL::TIMESTAMP AS using_date, NULL::TIMESTAMP AS update_date
FROM batches
