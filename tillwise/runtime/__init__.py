"""Runtime utilities for Spark jobs: session configuration, shared storage, threads and logging."""
