"""starhouse: a Spark-native retail data warehouse toolkit.

It profiles a read-only operational source (keys, missing values, dictionaries,
candidate measures and dimensions), loads it into a Parquet star schema, answers
measure queries through a semantic model, keeps the warehouse fresh from change
feeds and streams, and takes labelled, verifiable snapshots. Every job is a
DataFrame plan that Spark partitions, shuffles and optimises.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
