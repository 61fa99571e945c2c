SELECT * FROM judged_rows WHERE reasons <> ''
