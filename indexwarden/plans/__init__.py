"""Daily pipelines: validation suites, their outputs and the combined report."""
