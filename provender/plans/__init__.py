"""The analyses, each a function of DataFrames that Spark plans as one query."""
