"""Player behaviour models, trained with Spark ML and backtested on held-out time periods."""
