"""Runtime utilities for jobs: the shared workspace, caching and file system access."""
