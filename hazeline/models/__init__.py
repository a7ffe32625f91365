"""Models trained on sensor readings, using Spark SQL for features and MLlib for fitting."""
