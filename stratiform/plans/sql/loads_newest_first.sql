-- Load history, newest first, then by file name.
SELECT * FROM load_log ORDER BY last_load_time DESC, file_name ASC
