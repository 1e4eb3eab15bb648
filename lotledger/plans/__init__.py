"""Job definitions. Each takes a SparkSession and a data directory and connects sources to operators."""
