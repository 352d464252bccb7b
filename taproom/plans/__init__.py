"""Jobs of the directory lake, each a function of a SparkSession and a table folder."""
