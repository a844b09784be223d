"""Cross-validated readmission risk model on pyspark.ml.

Folds, fill values, training, scoring and the exact ROC AUC are all Spark
jobs; only per-fold fill values and metrics (a few hundred numbers) reach
the driver.
"""
