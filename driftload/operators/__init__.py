"""DataFrame -> DataFrame operators of the loader, shared by batch and streaming jobs."""
