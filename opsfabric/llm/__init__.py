"""Jobs that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames and the job that applies it to
the corpus tables (``documents``, ``labels``, ``embeddings``) of a folder.
"""
