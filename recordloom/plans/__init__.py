"""End-to-end plans built from the operators: consolidation, reports and data quality."""
