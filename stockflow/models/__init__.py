"""Statistical and machine learning models for items, teams, batches and sites."""
