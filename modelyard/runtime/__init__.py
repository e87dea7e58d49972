"""Cluster runtime utilities: session settings, shared file system access, scratch tables and caching."""
