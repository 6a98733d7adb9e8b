"""Ready-to-run jobs: each binds operators to the stored tables under a data folder.

Every job takes (spark, root), where root is the folder holding the tables, and
returns a DataFrame; jobs with sinks write first and return what they read back.
"""
