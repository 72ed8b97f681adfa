"""Price-history data lake and star schema on Apache Spark."""
