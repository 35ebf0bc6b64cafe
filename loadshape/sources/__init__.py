"""Table readers, upload-line parsing and CSV/text sinks."""
