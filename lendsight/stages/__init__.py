"""Individual stages of the load job and the generator, for tracing how a value is derived."""
