"""Models for inventory planning, trained with Spark ML."""
