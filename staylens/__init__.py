"""staylens: 30-day hospital readmission analytics on Spark DataFrames.

The package turns delivered stay, hospital, severity and code-catalogue
records into readmission labels, history features, a typed feature export
and a cross-validated boosted-tree risk model.  Every step is a DataFrame
transformation, so the work is partitioned and shuffled by Spark rather
than pulled onto one machine.
"""

__version__ = "0.1.0"
