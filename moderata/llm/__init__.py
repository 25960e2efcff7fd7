"""Preparing text corpora for language-model training: cleaning, deduplication, mixing,
tokenising and archiving, each as a Spark job over whole tables."""
