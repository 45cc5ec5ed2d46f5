SELECT source_file, record.row_num, record.fields AS field_values
FROM parsed_lines AS record JOIN parsed_lines AS head USING (source_file)
WHERE head.row_num = 0 AND record.row_num > 0 AND len(record.fields) = len(head.fields)
