"""Spark jobs for a job-advert site: publish listings, expire inactive posts and run A/B tests on messages."""

__version__ = "0.1.0"
