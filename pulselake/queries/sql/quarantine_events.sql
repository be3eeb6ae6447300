SELECT line_id, raw, errors FROM (${judged_lines}) WHERE NOT is_valid
