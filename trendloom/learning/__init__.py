"""ML models for tagging, title scoring, forecasting, clustering, topics and recommendation."""
