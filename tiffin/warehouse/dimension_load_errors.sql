SELECT member_kind, file_name, line_no, field_count, reason, column_name, line_text
FROM checked_lines
WHERE reason IS NOT NULL
