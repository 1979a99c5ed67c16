"""Filters for web pages, page content and documents."""
