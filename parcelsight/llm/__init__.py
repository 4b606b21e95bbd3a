"""Operators for preparing text corpora: quality scoring and rules, near and
substring deduplication, main-text extraction, tokenising, language-model
scoring, fingerprints, sharding and packing.  Each works on DataFrames with the
columns ``doc_id`` and ``text`` (pages: ``html``) and ignores other columns."""
