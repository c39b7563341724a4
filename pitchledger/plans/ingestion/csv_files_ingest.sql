SELECT * FROM file_rows
