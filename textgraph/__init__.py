"""textgraph: turn tables or streams of documents into per-document knowledge graphs.

Entity mentions (nodes) and labelled relations (edges) come either from an external
annotator's replies or from the built-in lexicon extractor. Every operator is a function
from DataFrames to DataFrames, so Catalyst plans the whole job and the work runs on the
executors; Python runs inside tasks only for per-document k-means, the annotator adapter
and the bounded-memory frequent-items sketch.
"""

__version__ = "0.1.0"
