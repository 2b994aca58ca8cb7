SELECT DISTINCT measure_name, condition_name FROM clean_readmissions WHERE measure_name IS NOT NULL
