"""Jobs that prepare text corpora for training language models.

``queries`` runs each job over a folder of tables. The operators behind them
take DataFrames:

- ``quality_rules``, ``quality_model``: which documents are worth keeping
- ``digest_index``, ``similar_sets``, ``repeats``: copies, near copies and repeated passages
- ``secret_scan``, ``licences``: what a document must not or may contain
- ``mixing``, ``packing``: how often each document is used, and in which sequence
- ``revisits``: not-modified captures of a web archive

Documents have ``doc_id``, ``text`` and ``source``. Intermediate tables go to
the shared folder that ``spark.checkpoint.dir`` names; the digest index is a
table of the session's catalog.
"""
