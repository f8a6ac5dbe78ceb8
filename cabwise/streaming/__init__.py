"""The ride stream: publishing, decoding, windowed aggregates and sinks."""
