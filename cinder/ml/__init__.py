"""Feature preparation, model builders, evaluation and tuning with pyspark.ml."""
