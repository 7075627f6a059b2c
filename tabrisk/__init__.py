"""tabrisk: risk modelling on tabular patient records, built on Spark DataFrames and Spark ML.

The package loads and cleans check-up records (unit conversion, median imputation,
outlier trimming, derived features), profiles them, trains and evaluates binary
classifiers, and computes what-if risk curves. Every operator takes and returns
DataFrames, so the data stays distributed; only small statistics (medians, bounds,
model parameters) ever reach the Spark driver.
"""

__version__ = "0.1.0"
