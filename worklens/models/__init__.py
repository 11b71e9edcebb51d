"""Models trained on warehouse data to impute missing values flagged by the exception rules and extend those rules."""
