"""Build feature tables for model training from raw loans. Rows are deduplicated."""
