"""Operators that prepare a text corpus for language-model training.

| Module | Operator |
| --- | --- |
| `style_tree` | Main-content extraction from web pages, using a style tree per site. |
| `warc` | Reading and writing web archives. |
| `language_id` | Compression-based language identification. |
| `quality` | A quality classifier trained on trusted and unlabelled texts. |
| `exact_dedup` | Exact deduplication with an extendible-hash index. |
| `near_dedup` | Near-duplicate detection with one-permutation MinHash. |
| `lm_scoring` | Text probability scoring with a log-bilinear language model. |
| `neighbours` | Nearest-neighbour search over embeddings, using stable projections in kd-trees. |
| `bpe` | Byte-level BPE encoding and decoding. |
| `packing` | Sequence packing that reduces padding, using multiway differencing. |

`queries` applies each operator to the tables in a data directory. Operators select only the columns
they need, so other input columns never collide with their internal ones. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
