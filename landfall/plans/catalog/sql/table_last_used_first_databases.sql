-- uses: table_last_used, trial_tables
SELECT * FROM table_last_used SEMI JOIN trial_tables USING (table_id)
