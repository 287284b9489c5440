"""Structured Streaming jobs: landed batches applied to the article store
one landing batch at a time, live daily counts and streaming sentiment."""
