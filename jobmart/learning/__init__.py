"""Models trained on job postings: salary, work type, role clustering, recommendations and forecasts."""
