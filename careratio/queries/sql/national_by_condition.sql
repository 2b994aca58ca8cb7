SELECT condition_name, national_avg_ratio, best_ratio, worst_ratio,
  total_hospitals, hospitals_penalized, pct_penalized
FROM national_summary
