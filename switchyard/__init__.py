"""switchyard: Spark jobs for telecom call-detail records and mobile-app events.

The package loads raw call-record CSV lines and app-event JSON files into typed
tables, repairs and types user profiles, enriches events with profiles, and
builds the traffic and activity reports on top of them. Every job is a plan of
DataFrame operations that Spark runs in parallel; nothing is gathered on the
driver except bounded results such as a top-k list or a schema.
"""

__all__ = ["session", "schemas"]
