SELECT file_id, path, size_bytes, landed_at FROM workbook_files WHERE starts_with(path, 'files/Base')
