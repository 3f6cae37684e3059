"""Jobs that read from and write to storage, invoked by a scheduler or the CLI."""
