"""Models trained on past deliveries: volume, routing, reject risk, outliers and message templates."""
