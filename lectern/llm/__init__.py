"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or pages:

* ``weak_labels``      quality scores learned from overlapping heuristic labellers
* ``quality_rules``    decision lists of threshold conditions learned from labelled documents
* ``vector_search``    exact top-k inner products by reading sorted lists
* ``source_mixing``    interleaving sources to target weights
* ``token_counts``     token counts by distinct pre-token
* ``language_id``      language by cross-parsing against labelled text
* ``byte_tokens``      byte-level BPE encoding and decoding
* ``url_filter``       page verdicts from host rules and boosted trees
* ``near_duplicates``  groups of near-identical documents
* ``secret_scan``      spans that look like credentials
* ``phrase_mining``    phrases whose words occur together out of proportion
* ``hard_negatives``   vectors of another label that score nearly as high as a positive
* ``repeated_passages``  texts without the passages that other texts had before

``queries`` applies each to its whole table in a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that call them, so executors
# need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
