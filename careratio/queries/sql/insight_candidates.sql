SELECT * EXCLUDE (ai_insight, ai_recommendation) FROM batch_insights
