"""Sources and sinks: tables, CSV extracts, the message topic, the keyed store and the saved-query log."""
