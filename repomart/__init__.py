"""Analytics for catalogues of code repositories, on Apache Spark."""
