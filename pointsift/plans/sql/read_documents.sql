SELECT doc_id, file_name, line_no, text FROM doc_lines
