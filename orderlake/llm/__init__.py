"""Preparing text corpora for language-model training: sharding, mixing,
near-duplicate removal, quality rules, scoring and packing, each as a Spark
job over tables of documents or embeddings."""
