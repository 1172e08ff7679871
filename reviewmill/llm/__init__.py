"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, mix and pack.

``toxicity``, ``quality``, ``url_rules``               filter documents
``line_dedup``, ``passage_dedup``, ``near_dedup``      deduplicate lines, passages and documents
``decontamination``                                    detects benchmark items in the corpus
``mixing``, ``token_counts``, ``pivot_search``         weight sources, count tokens, run vector similarity search
``resampling``, ``importance_models``                  sample the documents most similar to a target distribution
``infilling``, ``packing``, ``sequences``              convert documents to training texts and token sequences
``queries``                                            runs each of the above on a directory of Parquet tables

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``; toxicity scoring also requires
``lang``, and mixing requires ``source``. Unless its name indicates that it drops, splits or replicates rows, an
operator returns every input row with its output columns added. Other columns pass through, and any that share a name
with an output column are overwritten. Empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions that run in Python workers by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
