"""Topic sources and sinks: the envelope schema, batch and stream readers, topic writes."""
