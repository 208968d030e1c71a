"""Model training, evaluation, persistence and scoring on MLlib gradient-boosted trees."""
