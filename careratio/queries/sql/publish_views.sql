SELECT 'fact_readmissions' AS object_name, count(*) AS row_count, 18::BIGINT AS column_count
FROM fact_table
UNION ALL SELECT 'v_hospital_kpis', count(*), 17 FROM hospital_kpis
UNION ALL SELECT 'v_hospital_recommendations', count(*), 14 FROM hospital_recommendations
UNION ALL SELECT 'v_national_summary', count(*), 8 FROM national_summary
UNION ALL SELECT 'v_state_scorecard', count(*), 10 FROM state_scorecard
UNION ALL SELECT 'v_high_risk_hospitals', count(*), 8 FROM high_risk_hospitals
UNION ALL SELECT 'v_hospital_profile', count(*), 17 FROM hospital_profile
