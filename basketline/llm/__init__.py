"""Text corpus preparation for language model training.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- every input row is processed, including duplicates and rows with a null id;
- extra input columns never collide with the operator's internal columns. When they are passed
  through, a result column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
