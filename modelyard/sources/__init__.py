"""Sources and sinks for Spark formats, databases, quoted delimited text, LIBSVM text and Spark event logs."""
