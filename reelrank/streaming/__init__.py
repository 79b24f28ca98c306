"""Structured Streaming jobs over the rating event stream and the search request stream."""
