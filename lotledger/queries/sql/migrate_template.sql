SELECT file_id, row_no, old_template,
    as_number(if(old_template, s.area_nfa_min, s.area_nsa_min)) AS area_nsa_min,
    as_number(if(old_template, s.area_nfa_max, s.area_nsa_max)) AS area_nsa_max,
    as_number(if(old_template, s.area_gfa_min, s.area_nfa_min)) AS area_nfa_min,
    as_number(if(old_template, s.area_gfa_max, s.area_nfa_max)) AS area_nfa_max,
    as_number(if(old_template, s.nfa_primary_price, s.nsa_primary_price)) AS nsa_primary_price,
    as_number(if(old_template, s.cfa_primary_price, s.nfa_primary_price)) AS nfa_primary_price,
    as_number(if(old_template, s.nfa_secondary_price, s.nsa_secondary_price)) AS nsa_secondary_price,
    as_number(if(old_template, s.cfa_secondary_price, s.nfa_secondary_price)) AS nfa_secondary_price
FROM survey_data s
WHERE feed = 'APARTMENT'
