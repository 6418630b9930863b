SELECT file_name, line_no, export_kind, status, if(status = 'accepted', fields[1], NULL) AS record_key
FROM validated_lines
