"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- rows with a null or duplicate `doc_id` are processed normally;
- other columns pass through, unless replaced by an output column of the same name;
- empty input produces an empty result with the usual schema.

The subpackage is pickled by value, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
