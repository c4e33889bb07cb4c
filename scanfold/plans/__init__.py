"""Jobs over a landing folder. Each public job takes ``(spark, root)`` and returns a DataFrame."""
