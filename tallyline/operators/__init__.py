"""Table operators: plain ``DataFrame -> DataFrame`` functions shared by batch and streaming jobs."""
