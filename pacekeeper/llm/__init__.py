"""Preparing a text corpus for model training: fingerprints, duplicate and boilerplate
removal, quality and toxicity scores, secrets and personal data, URL rules, benchmark
leaks and the final mix.

Each module holds one operator with its own interface; ``jobs`` applies them to the
tables of a corpus folder (``documents``, ``labels``, ``pages``, ``benchmark``)."""
