"""Analysis of search queries and search result quality."""
