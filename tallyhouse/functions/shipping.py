"""Ship the Python helpers of Pandas UDFs to executors by value.

Executors need not have this package installed: functions of a registered
module are serialized with their code instead of by import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
