"""Crawl scheduling and crawl history analysis for employer links."""
