"""clickflow: Spark jobs for app and web tracking logs.

The package cleans raw collector lines, decodes their JSON envelopes and
``key=value`` payloads, sets malformed lines aside with a reason, routes
records into day-partitioned warehouse tables, derives a de-duplicated login
feed, and computes reports over the decoded records.  Every job is a
DataFrame -> DataFrame function built from Spark column expressions, so
Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
