"""Preparation of training text at scale: sharding, packing, mixing, extraction, filtering and de-duplication."""

import os
import site
import sys

from pyspark import cloudpickle

_root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
_found_by_workers = {os.path.abspath(p) for p in (os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages())}
if _root not in _found_by_workers:
    # Python workers could not import this package, so its functions travel with their code.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
