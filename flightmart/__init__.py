"""flightmart: airline booking and operations analytics on Apache Spark.

The library reads an airline's booking database (bookings, tickets, ticket
legs, flights, boarding passes, airports, aircraft and seats), builds a daily
report per departure airport and answers questions about routes, fleet use,
traffic and sales. Every operator is a pure ``DataFrame -> DataFrame``
transformation made of built-in Spark expressions; actions are left to the
caller or to the sinks in :mod:`flightmart.sources.warehouse`.
"""

__version__ = "0.1.0"
