"""walletwatch: fraud scoring, case review and reporting for wallet payments, built on Spark.

Every operator is a function from DataFrames to a DataFrame. Batch jobs, the
streaming jobs and the reports share the same feature, triage and case rules,
so a transaction scored from a file and one scored from the topic get the
same answer.
"""

__version__ = "0.1.0"
