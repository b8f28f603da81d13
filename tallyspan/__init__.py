"""Product-usage statistics over per-client clickstream, computed with Spark."""
