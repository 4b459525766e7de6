"""ML jobs: feature engineering in Spark SQL, then model training, saving and scoring in Spark ML."""
