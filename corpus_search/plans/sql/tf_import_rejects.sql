-- uses: tf_lines_prefix
SELECT line_id, export_id, file_path, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL
