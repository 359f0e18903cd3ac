"""Send the code of Python task functions along with the tasks.

Functions passed to ``applyInPandas``/``mapInPandas`` are pickled by reference
to their module, which then has to be installed on every executor. Modules
registered here are pickled by value instead, so a job runs even where the
package is only on the driver (a notebook, a plain ``spark-submit``).
Installing the package on the executors remains the better choice for
production, and then this has no effect on results.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
