"""Order and support-ticket analytics for restaurant chains, on Apache Spark."""
