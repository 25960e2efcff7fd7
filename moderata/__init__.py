"""moderata: text-moderation analytics on Spark.

Batch and Structured Streaming jobs that land chat messages in a log, decode and
score them for toxicity on executors, keep review tables current and answer
service-health questions from the scorer's access log and scraped metrics.
"""

__version__ = "0.1.0"
