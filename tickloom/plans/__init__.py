"""Job wiring: derived tables of a warehouse root and ready-to-run jobs of (spark, root)."""
