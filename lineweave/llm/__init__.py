"""Training data preparation for language models. Nothing else in the library depends on this package.

``html_extraction``  main text extraction from web pages, using DOM paths shared by a host's pages
``toxicity``         toxicity scoring with a factorization machine over hashed terms
``minhash``          near-duplicate detection, verified against full shingle sets
``simhash``          fingerprinting and clustering by Hamming distance
``repeats``          repeated passage detection with suffix arrays
``neighbours``       nearest neighbour search by inner product with vantage-point trees
``chat``             chat templating and loss masks for conversations
``bpe``              BPE encoding via a table of distinct words, and decoding back to text
``packing``          document packing into fixed-length sequences
``token_store``      Parquet storage for token ids, with selective reads
``jobs``             entry points that run these steps on a directory of tables
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
