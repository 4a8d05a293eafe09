"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ...) or of
web pages, as a function of DataFrames, and one job ``(spark, tables_folder) -> DataFrame``
that applies it to a whole table:

* ``search``        -- exact BM25 top-k with an inverted index and block-max pruning
* ``web_archive``   -- writing and splitting-safe reading of WARC archives
* ``toxicity``      -- factorization machine over hashed terms
* ``mixing``        -- repetition of documents so that sources meet target weights
* ``fuzzy_lines``   -- removal of lines that nearly repeat
* ``near_copies``   -- groups of documents with nearly the same word shingles
* ``exact_copies``  -- groups of documents with the same text
* ``token_counts``  -- tokens per document for a word-level BPE vocabulary
* ``quality``       -- quadratic discriminant over document statistics
* ``bpe``           -- byte-level BPE encoding and decoding

``storage``, ``components`` and ``words`` are what these share.
"""
