"""Search and index maintenance for multi-tenant object collections, on Apache Spark."""

from siftwell.client import Hits, Page, Searcher, Writer, is_valid_query
from siftwell.sources.index import SearchIndex

__all__ = ["Hits", "Page", "SearchIndex", "Searcher", "Writer", "is_valid_query"]
