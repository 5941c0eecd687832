"""Record sources (files, tables, lines) and result-table sinks."""
