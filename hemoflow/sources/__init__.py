"""Typed scans of the stored tables and the raw call feed, and table export."""
