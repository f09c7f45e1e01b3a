"""Output storage: scratch space, dated job outputs and tables with atomic commits.

Existing output is never overwritten or deleted. New data is written to a new folder and becomes
current when a small commit file is published as the final step.
"""
