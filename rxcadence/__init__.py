"""Refill adherence and customer activity analytics for pharmacy orders, on Apache Spark."""
