"""DataFrame-to-DataFrame operators over accounting records and result tables."""
