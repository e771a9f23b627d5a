SELECT file_id, row_no, file_name, date_key,
    as_label(coalesce(c['project_name'], c['sub_project_name'])) AS project_name,
    as_label(c['sub_project_name']) AS sub_project_name,
    looked_up('Type', 'TENANT', clean(c['project_type'])) AS project_type,
    project_sub_type, city, district,
    as_label(c['tenant_name_vn']) AS tenant_name_vn,
    as_label(c['tenant_name_eng']) AS tenant_name_eng,
    nationality,
    as_label(c['industry_lv1']) AS industry_lv1,
    as_number(c['acquired_area']) AS acquired_area
FROM tenant_rows
QUALIFY NOT bool_or(repeated OR missed) OVER (PARTITION BY file_id)
