"""Statistical models. Spark aggregates the rows; the driver only works on fixed-size summaries."""
