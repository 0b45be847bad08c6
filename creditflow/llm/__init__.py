"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id, text, lang,
source, n_chars``) or of web pages (``page_id, url, html``):

* ``mixing``         - draw sources to target weights by systematic sampling
* ``factorisation``  - quality classifier, a factorisation machine
* ``contamination``  - find benchmark passages inside documents
* ``line_rules``     - clean documents line by line, reject the rest
* ``simhash``        - near-duplicate groups by SimHash fingerprints
* ``line_runs``      - remove lines that many documents share
* ``toxicity``       - toxicity score from class-conditional language models
* ``attention``      - language-model score from a small attention model
* ``page_text``      - main text of web pages
* ``language``       - language identification
* ``vector_search``  - exact search for the largest inner products
* ``spelling``       - spelling variants of the corpus's words
* ``filter_audit``   - what document filters remove, alone and in every order

``queries`` applies each of them to the tables of a folder.
"""
