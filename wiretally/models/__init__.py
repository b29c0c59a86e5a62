"""Jobs that train models on the logs. As in `plans`, each takes a SparkSession and a source."""
