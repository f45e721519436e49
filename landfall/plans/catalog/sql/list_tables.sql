-- uses: lasting_tables
SELECT * EXCLUDE (view_text) FROM lasting_tables
