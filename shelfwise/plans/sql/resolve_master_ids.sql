SELECT master_kind, name, arg_max(id, row_pos) AS id, COUNT(*) AS rows FROM name_master GROUP BY master_kind, name
