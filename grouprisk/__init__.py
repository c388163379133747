"""Group-lending credit risk on Spark: point-in-time repayment features, default labels,
random-forest default models with a cold-start fallback, cutoff selection, risk lists and their
evaluation, all as DataFrame and MLlib jobs."""

__version__ = "0.1.0"
