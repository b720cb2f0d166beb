"""Training-data preparation on Spark: filtering, de-duplication, mixing and tokenising of text.

Each module holds one operator over a table of documents (or vectors); ``queries`` applies them
to whole tables. Text work runs inside tasks on Arrow batches, everything that relates documents
to each other runs as Spark joins and aggregates.
"""
