"""shoplens: Spark-native analytics for a shop's event logs.

Trending items, page views, exact and hashed unique visitors, URL traffic,
marketing-channel counts, repeated login failures, order-payment timeouts and
payment-to-receipt reconciliation, on batch tables and Structured Streaming.

Layout:
  functions/  column expressions (strict parsing, bit-position hashing, time bins)
  sources/    table readers, raw-line ingestion, message-topic envelopes, sinks
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the end-to-end analyses, each a DataFrame job with its defaults
  streaming/  the same analyses as continuous, checkpointed queries
"""

__version__ = "0.1.0"
