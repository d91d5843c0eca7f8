"""Feature transforms, churn classifiers, tuning and evaluation on Spark ML."""
