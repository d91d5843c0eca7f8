"""churnlens: customer-churn analytics on e-commerce activity logs, built on Spark.

The package loads and cleans activity and catalog data, builds labelled
per-user churn snapshots, profiles and tests their features, trains and
compares churn classifiers, and scores users month by month. Every job is a
DataFrame or MLlib plan, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
