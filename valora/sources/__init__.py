"""Readers for the listing, auction, crawl and reference tables."""
