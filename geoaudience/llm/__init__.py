"""Jobs that prepare text and embedding corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; the ``run_*``
functions bind the tables stored under one folder.

* ``quality`` -- importance resampling towards a target text distribution
* ``toxicity`` -- scores from the nearest labelled examples
* ``near_duplicates`` -- groups of documents whose shingle sets nearly agree
* ``mixing`` -- a mix of sources with given weights, in interleaved order
* ``sentence_pieces`` -- byte-pair encoding and decoding with a piece model
* ``token_files`` -- token ids as raw binary shards with a keyed index
* ``sharding`` -- stable assignment of records to shards
* ``language`` -- language identification
* ``vector_search`` -- nearest vectors by inner product
* ``vector_duplicates`` -- groups of nearly equal vectors
* ``centroids`` -- clusters of vectors around centroids
* ``licenses`` -- the licenses that documents name or quote
* ``spellings`` -- spelling variants and their commonest forms

``text`` and ``running`` hold what several of them share.
"""
