"""Crawl plans for the collectors: which pages, categories and links to fetch next."""
