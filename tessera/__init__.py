"""tessera: a PySpark library that builds and incrementally maintains a dimensional
retail-sales warehouse (staging, typed lines, a normalised core with slowly changing
dimensions, a star-schema mart), with data checks, reports, feed preparation, CSV sources
and Structured Streaming."""
