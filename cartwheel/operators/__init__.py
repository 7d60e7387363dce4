"""Composable DataFrame operators: profiling, cleaning, enrichment and analytics."""
