SELECT file_id, row_no, file_name, name_date AS date_key,
    as_label(c['project_name']) AS project_name,
    title_case(project_name_eng) AS project_name_eng,
    as_label(c['investor_name']) AS investor_name,
    investor_nationality, industry_lv1,
    looked_up('Investment_Form', NULL, clean(c['investment_form'])) AS investment_form,
    city, district,
    as_number(c['registered_fdi']) AS registered_fdi,
    as_number(c['additional_fdi']) AS additional_fdi,
    as_date(c['registered_date']) AS registered_date,
    as_label(c['project_objective']) AS project_objective,
    folded(clean(c['email'])) AS email
FROM investment_rows
WHERE name_date IS NOT NULL
QUALIFY NOT bool_or(missed) OVER (PARTITION BY file_id)
