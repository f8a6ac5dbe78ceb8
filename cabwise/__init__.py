"""cabwise: trip-record analytics on Spark.

Loads monthly taxi trip files idempotently, turns nested JSON and REST
pages into relational tables, checks data quality, answers revenue, tip
and zone questions, aggregates the ride stream in event-time windows and
retrieves release-note passages by embedding similarity. Every job is a
Spark DataFrame plan; Python runs only inside Arrow-batched tasks where a
caller-supplied model must be called.
"""

__all__ = ["session", "schemas"]
