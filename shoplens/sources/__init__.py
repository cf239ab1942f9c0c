"""Table readers, raw-line ingestion, message-topic envelopes and sinks."""
