"""Data quality, change history and deduplication jobs for the scraped listing feed."""
